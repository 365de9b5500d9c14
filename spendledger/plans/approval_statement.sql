SELECT id, subscription_id, ticket, amount, currency, date_from, date_to, time_created FROM approvals
ORDER BY subscription_id, date_to DESC, id
