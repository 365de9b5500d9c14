SELECT r.id, r.finance_id, r.month, r.finance_code, n.display_name, r.subscription_id, r.amount
FROM recoveries r JOIN ({latest_names}) n USING (subscription_id)
WHERE r.month >= DATE '2025-01-01' AND r.month < DATE '2026-01-01'
