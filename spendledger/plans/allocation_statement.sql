SELECT id, subscription_id, ticket, amount, currency, time_created FROM allocations
ORDER BY subscription_id, time_created DESC, id
