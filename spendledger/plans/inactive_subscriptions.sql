WITH log AS ({detect_detail_changes}),
latest AS (SELECT subscription_id, max(received_at) AS t FROM log GROUP BY 1)
SELECT DISTINCT s.subscription_id FROM subscriptions s
JOIN latest l USING (subscription_id)
JOIN log g ON g.subscription_id = l.subscription_id AND g.received_at = l.t
WHERE NOT s.abolished AND g.state = 'Disabled' AND g.received_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 90 DAY
