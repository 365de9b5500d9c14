WITH summary AS ({subscription_summary}),
inactive AS ({inactive_subscriptions}),
counts AS (SELECT subscription_id, count(*) AS n FROM approvals GROUP BY 1)
SELECT s.subscription_id, s.approved, s.allocated, s.total_cost,
       CASE WHEN coalesce(c.n, 0) > 0 AND abs(s.total_cost - s.approved) >= 0.001 THEN s.total_cost - s.approved END AS approval_adjustment,
       CASE WHEN coalesce(c.n, 0) > 0 AND abs(s.total_cost - s.allocated) >= 0.001 THEN s.total_cost - s.allocated END AS allocation_adjustment
FROM summary s JOIN inactive USING (subscription_id) LEFT JOIN counts c USING (subscription_id)
