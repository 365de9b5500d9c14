-- The waterfall written as a recursive walk over each subscription's lines in priority order.
WITH RECURSIVE lines AS (
    SELECT f.id, f.subscription_id, f.finance_code,
           f.amount - coalesce((SELECT sum(r.amount) FROM recoveries r WHERE r.finance_id = f.id), 0) AS remaining,
           row_number() OVER (PARTITION BY f.subscription_id ORDER BY f.priority, f.id) AS k
    FROM funding_lines f
    WHERE f.subscription_id IS NOT NULL AND f.date_from <= DATE '2026-01-01' AND f.date_to >= DATE '2026-01-01'
),
spend AS (
    SELECT subscription_id, sum(total_cost) AS u FROM ({usage_store})
    WHERE date >= DATE '2026-01-01' AND date <= DATE '2026-01-31' GROUP BY 1
),
walk AS (
    SELECT l.id, l.subscription_id, l.finance_code, l.k,
           least(l.remaining, coalesce(s.u, 0)) AS charge,
           least(l.remaining, coalesce(s.u, 0)) AS charged, coalesce(s.u, 0) AS u
    FROM lines l LEFT JOIN spend s USING (subscription_id) WHERE l.k = 1
    UNION ALL
    SELECT l.id, l.subscription_id, l.finance_code, l.k,
           least(l.remaining, w.u - w.charged), w.charged + least(l.remaining, w.u - w.charged), w.u
    FROM walk w JOIN lines l ON l.subscription_id = w.subscription_id AND l.k = w.k + 1
)
SELECT id AS finance_id, subscription_id, DATE '2026-01-01' AS month, finance_code, charge AS amount FROM walk
