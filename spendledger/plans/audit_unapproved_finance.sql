SELECT f.id, f.subscription_id, f.ticket, f.date_from, f.date_to, f.amount, f.priority, f.finance_code
FROM funding_lines f
WHERE f.date_to >= DATE '2025-10-01'
  AND (f.ticket IS NULL OR (f.ticket <> '' AND NOT EXISTS (
        SELECT 1 FROM approvals a WHERE starts_with(a.ticket, f.ticket))))
