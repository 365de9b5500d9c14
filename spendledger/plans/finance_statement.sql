SELECT id, subscription_id, ticket, amount, priority, finance_code, date_from, date_to FROM funding_lines
ORDER BY subscription_id NULLS LAST, date_to DESC, id
