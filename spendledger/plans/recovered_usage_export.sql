SELECT u.subscription_id, n.display_name, date_trunc('month', u.date)::DATE AS month,
       sum(u.total_cost) AS total_cost, sum(u.amortised_cost) AS amortised_cost, sum(u.cost) AS cost
FROM ({usage_store}) u JOIN ({latest_names}) n USING (subscription_id)
WHERE u.date >= DATE '2025-01-01' AND u.date < DATE '2026-01-01'
  AND u.subscription_id IN (SELECT subscription_id FROM recoveries)
GROUP BY 1, 2, 3
