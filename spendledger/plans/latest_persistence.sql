SELECT s.subscription_id, p.always_on FROM subscriptions s
LEFT JOIN (SELECT subscription_id, arg_max(always_on, id) AS always_on FROM persistence_log GROUP BY 1) p USING (subscription_id)
