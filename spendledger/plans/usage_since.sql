-- tags are left out: a map column with repeated keys cannot be read by every engine.
SELECT subscription_id, date, id, product, resource_id, cost, amortised_cost, total_cost
FROM ({usage_store}) WHERE date >= DATE '2026-03-01'
