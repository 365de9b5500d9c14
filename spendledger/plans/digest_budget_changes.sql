WITH a AS (
    SELECT subscription_id, list(amount ORDER BY id) AS amounts, sum(amount) AS total FROM approvals
    WHERE time_created > TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY 1
),
l AS (
    SELECT subscription_id, list(amount ORDER BY id) AS amounts, sum(amount) AS total FROM allocations
    WHERE time_created > TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY 1
),
subs AS (SELECT subscription_id FROM a UNION SELECT subscription_id FROM l)
SELECT s.subscription_id, n.display_name AS name, coalesce(a.amounts, []) AS approval_amounts, coalesce(a.total, 0) AS approved_new,
       coalesce(l.amounts, []) AS allocation_amounts, coalesce(l.total, 0) AS allocated_new
FROM subs s LEFT JOIN a USING (subscription_id) LEFT JOIN l USING (subscription_id)
LEFT JOIN ({latest_names}) n USING (subscription_id)
WHERE s.subscription_id IN (SELECT subscription_id FROM subscriptions)
