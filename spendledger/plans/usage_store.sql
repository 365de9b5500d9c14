-- Rows kept in the usage store after every upload is applied in upload_id order:
-- a valid line of an applied upload stays unless a later applied upload's range covers its date.
WITH uploads AS (
    SELECT DISTINCT upload_id, kind, start_date, end_date FROM usage_uploads
),
valid AS (
    SELECT * FROM usage_lines
    WHERE id IS NOT NULL AND subscription_id IS NOT NULL AND date IS NOT NULL
      AND total_cost IS NOT NULL AND invoice_section IS NOT NULL
),
monthly AS (
    SELECT v.upload_id, min(v.date) AS lo, max(v.date) AS hi, count(*) AS n,
           count(*) FILTER (WHERE v.monthly_upload IS NULL) AS unlabelled
    FROM valid v JOIN uploads u ON u.upload_id = v.upload_id AND u.kind = 'monthly'
    GROUP BY v.upload_id
),
applied AS (
    SELECT upload_id, start_date AS lo, end_date AS hi FROM uploads WHERE kind = 'regular'
    UNION ALL
    SELECT upload_id, lo, hi FROM monthly WHERE n > 0 AND unlabelled = 0
)
SELECT v.* FROM valid v
WHERE v.upload_id IN (SELECT upload_id FROM applied)
  AND NOT EXISTS (
      SELECT 1 FROM applied a
      WHERE a.upload_id > v.upload_id AND v.date BETWEEN a.lo AND a.hi
  )
