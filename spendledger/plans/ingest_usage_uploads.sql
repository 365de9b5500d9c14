SELECT upload_id, id, subscription_id, date, cost, amortised_cost, total_cost, monthly_upload
FROM ({usage_store})
