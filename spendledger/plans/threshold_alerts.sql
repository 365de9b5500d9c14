-- Spend before and after the latest regular upload, each from the usage store replayed up to that point.
WITH cut AS (SELECT max(upload_id) AS u FROM usage_uploads WHERE kind = 'regular'),
uploads AS (SELECT DISTINCT upload_id, kind, start_date, end_date FROM usage_uploads),
valid AS (
    SELECT * FROM usage_lines
    WHERE id IS NOT NULL AND subscription_id IS NOT NULL AND date IS NOT NULL
      AND total_cost IS NOT NULL AND invoice_section IS NOT NULL
),
monthly AS (
    SELECT v.upload_id, min(v.date) AS lo, max(v.date) AS hi, count(*) AS n,
           count(*) FILTER (WHERE v.monthly_upload IS NULL) AS unlabelled
    FROM valid v JOIN uploads u ON u.upload_id = v.upload_id AND u.kind = 'monthly' GROUP BY v.upload_id
),
applied AS (
    SELECT upload_id, start_date AS lo, end_date AS hi FROM uploads WHERE kind = 'regular'
    UNION ALL SELECT upload_id, lo, hi FROM monthly WHERE n > 0 AND unlabelled = 0
),
spend AS (
    SELECT v.subscription_id,
           sum(v.total_cost) FILTER (WHERE v.upload_id <= c.u AND NOT EXISTS (
               SELECT 1 FROM applied a WHERE a.upload_id > v.upload_id AND a.upload_id <= c.u AND v.date BETWEEN a.lo AND a.hi)) AS after_cost,
           sum(v.total_cost) FILTER (WHERE v.upload_id < c.u AND NOT EXISTS (
               SELECT 1 FROM applied a WHERE a.upload_id > v.upload_id AND a.upload_id < c.u AND v.date BETWEEN a.lo AND a.hi)) AS before_cost
    FROM valid v, cut c
    WHERE v.upload_id IN (SELECT upload_id FROM applied)
    GROUP BY 1
),
position AS (
    SELECT s.subscription_id, coalesce(l.allocated, 0) AS allocated,
           coalesce(p.after_cost, 0) AS after_cost, coalesce(p.before_cost, 0) AS before_cost
    FROM subscriptions s
    LEFT JOIN (SELECT subscription_id, sum(amount) AS allocated FROM allocations GROUP BY 1) l USING (subscription_id)
    LEFT JOIN spend p USING (subscription_id)
),
bands AS (SELECT * FROM (VALUES (0.50, 0.75), (0.75, 0.90), (0.90, 0.95), (0.95, NULL)) b(lo, hi))
SELECT subscription_id, CAST(lo * 100 AS INTEGER) AS threshold FROM position, bands
WHERE after_cost <> 0 AND after_cost >= lo * allocated
  AND (CASE WHEN hi IS NULL THEN allocated > 0 ELSE after_cost < hi * allocated END OR allocated = 0)
  AND NOT (before_cost <> 0 AND before_cost >= lo * allocated)
