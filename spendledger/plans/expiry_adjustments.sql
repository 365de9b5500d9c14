WITH summary AS ({subscription_summary}),
expired AS (
    SELECT * FROM summary
    WHERE NOT coalesce(always_on, false) AND (approved_to IS NULL OR approved_to <= DATE '2026-04-01')
)
SELECT subscription_id, 'approvals' AS ledger, 'Expiry adjustment' AS ticket, total_cost - approved AS amount,
       approved_from AS date_from, approved_to AS date_to
FROM expired WHERE approved - total_cost >= 0.001 AND approved_from IS NOT NULL AND approved_to IS NOT NULL
UNION ALL
SELECT subscription_id, 'allocations', 'Expiry adjustment', total_cost - allocated, NULL, NULL
FROM expired WHERE allocated - total_cost >= 0.001
