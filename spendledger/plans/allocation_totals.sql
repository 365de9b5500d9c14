SELECT s.subscription_id, coalesce(sum(a.amount), 0) AS allocated
FROM subscriptions s LEFT JOIN allocations a USING (subscription_id) GROUP BY s.subscription_id
