WITH summary AS ({subscription_summary})
SELECT subscription_id, name, abolished, allocated, total_cost, allocated - total_cost AS remaining,
       round_even(allocated - total_cost, 2) < 0 AS overspent
FROM summary WHERE NOT abolished
ORDER BY name ASC NULLS LAST, subscription_id
