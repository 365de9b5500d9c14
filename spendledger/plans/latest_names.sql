-- Latest cleaned display_name of every reported subscription.
SELECT subscription_id, replace(display_name, chr(0), 'NUL') AS display_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY report_id DESC) AS rn
    FROM status_reports
) WHERE rn = 1
