SELECT f.id AS finance_id, a.id AS approval_id, n.display_name, f.subscription_id, f.ticket,
       a.date_from AS app_date_from, f.date_from AS fin_date_from, datediff('day', a.date_from, f.date_from) AS startdiff,
       a.date_to AS app_date_to, f.date_to AS fin_date_to, datediff('day', a.date_to, f.date_to) AS enddiff
FROM funding_lines f
JOIN approvals a ON a.subscription_id = f.subscription_id AND a.ticket = f.ticket
JOIN ({latest_names}) n ON n.subscription_id = f.subscription_id
WHERE a.date_to >= DATE '2025-04-01'
