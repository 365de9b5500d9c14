WITH up AS (SELECT DISTINCT upload_id, start_date, end_date FROM usage_uploads WHERE kind = 'regular'),
reports AS (
    SELECT l.subscription_id, l.upload_id, u.start_date, u.end_date, sum(l.total_cost) AS cost
    FROM usage_lines l JOIN up u USING (upload_id)
    WHERE l.id IS NOT NULL AND l.subscription_id IS NOT NULL AND l.date IS NOT NULL
      AND l.total_cost IS NOT NULL AND l.invoice_section IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT subscription_id, upload_id, start_date, end_date, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY upload_id DESC) AS rn FROM reports
) WHERE rn = 1
