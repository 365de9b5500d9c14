WITH seen AS (
    SELECT subscription_id FROM usage_lines WHERE subscription_id IS NOT NULL
    UNION SELECT subscription_id FROM status_reports WHERE subscription_id IS NOT NULL
)
SELECT subscription_id, admin, abolished, false AS registered_now FROM subscriptions
UNION ALL
SELECT subscription_id, '00000000-0000-0000-0000-000000000001', false, true FROM seen
WHERE subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
