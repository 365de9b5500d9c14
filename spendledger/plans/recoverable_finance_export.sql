SELECT n.display_name, f.id, f.subscription_id, f.finance_code, f.date_from, f.date_to, f.amount, f.ticket, f.priority
FROM funding_lines f JOIN ({latest_names}) n USING (subscription_id)
WHERE f.date_to >= DATE '2025-01-01' AND f.date_from < DATE '2026-01-01'
