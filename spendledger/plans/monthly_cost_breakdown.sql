SELECT subscription_id, date_trunc('month', date)::DATE AS month, strftime(date_trunc('month', date), '%b-%Y') AS label,
       round_even(coalesce(sum(cost), 0), 2) AS cost, round_even(coalesce(sum(amortised_cost), 0), 2) AS amortised_cost,
       round_even(coalesce(sum(total_cost), 0), 2) AS total_cost
FROM ({usage_store}) WHERE date >= DATE '2025-01-01'
GROUP BY 1, 2, 3
