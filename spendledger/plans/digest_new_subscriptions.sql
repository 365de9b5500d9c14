WITH summary AS ({subscription_summary})
SELECT m.subscription_id, m.name, m.status, m.approved, m.allocated, m.total_cost
FROM summary m JOIN subscriptions s USING (subscription_id)
WHERE s.time_created > TIMESTAMPTZ '2026-02-01 00:00:00+00'
