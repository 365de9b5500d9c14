SELECT s.subscription_id, d.active, d.reason FROM subscriptions s
LEFT JOIN (SELECT subscription_id, arg_max(active, id) AS active, arg_max_null(reason, id) AS reason FROM desired_states GROUP BY 1) d
USING (subscription_id)
