-- The highest report_id report of every reported subscription, cleaned.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY report_id DESC) AS rn FROM ({cleaned_reports})
) WHERE rn = 1
