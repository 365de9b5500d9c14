SELECT id, finance_id, subscription_id, month, finance_code, amount, date_recovered FROM recoveries
ORDER BY subscription_id, month DESC, finance_id
