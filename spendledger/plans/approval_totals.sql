SELECT s.subscription_id, min(a.date_from) AS approved_from, max(a.date_to) AS approved_to, coalesce(sum(a.amount), 0) AS approved
FROM subscriptions s LEFT JOIN approvals a USING (subscription_id) GROUP BY s.subscription_id
