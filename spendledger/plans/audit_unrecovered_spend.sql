SELECT u.subscription_name, date_trunc('month', u.date)::DATE AS month, sum(u.total_cost) AS total_cost
FROM ({usage_store}) u
WHERE date_trunc('month', u.date) >= DATE '2025-01-01' AND date_trunc('month', u.date) < DATE '2026-01-01'
  AND NOT EXISTS (SELECT 1 FROM recoveries r WHERE r.subscription_id = u.subscription_id
                  AND r.month = date_trunc('month', u.date)::DATE)
GROUP BY 1, 2
