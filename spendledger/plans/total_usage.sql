SELECT min(date) AS first_usage, max(date) AS latest_usage, coalesce(sum(cost), 0) AS cost,
       coalesce(sum(amortised_cost), 0) AS amortised_cost, coalesce(sum(total_cost), 0) AS total_cost
FROM ({usage_store}) WHERE date >= DATE '2025-01-01' AND date < DATE '2026-04-01'
