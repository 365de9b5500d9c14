WITH uploads AS (SELECT DISTINCT upload_id FROM usage_uploads WHERE kind = 'monthly'),
stats AS (
    SELECT upload_id, min(date) AS lo, max(date) AS hi, count(*) AS n,
           count(*) FILTER (WHERE monthly_upload IS NULL) AS unlabelled
    FROM usage_lines
    WHERE id IS NOT NULL AND subscription_id IS NOT NULL AND date IS NOT NULL
      AND total_cost IS NOT NULL AND invoice_section IS NOT NULL
    GROUP BY upload_id
)
SELECT u.upload_id, coalesce(s.n > 0 AND s.unlabelled = 0, false) AS accepted,
       CASE WHEN s.n > 0 AND s.unlabelled = 0 THEN s.lo END AS range_start,
       CASE WHEN s.n > 0 AND s.unlabelled = 0 THEN s.hi END AS range_end,
       CASE WHEN s.n > 0 AND s.unlabelled = 0 THEN s.n ELSE 0 END AS lines
FROM uploads u LEFT JOIN stats s USING (upload_id)
