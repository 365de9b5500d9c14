SELECT n.display_name, a.id, a.subscription_id, a.ticket, a.amount, a.date_from, a.date_to
FROM approvals a JOIN ({latest_names}) n USING (subscription_id)
WHERE a.date_to >= DATE '2025-04-01'
  AND (a.ticket IS NULL OR (a.ticket <> '' AND NOT EXISTS (
        SELECT 1 FROM funding_lines f WHERE starts_with(f.ticket, a.ticket))))
