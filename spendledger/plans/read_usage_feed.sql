SELECT upload_id, id, subscription_id, date, total_cost,
       CASE WHEN id IS NULL THEN 'id' WHEN subscription_id IS NULL THEN 'subscription_id' WHEN date IS NULL THEN 'date'
            WHEN total_cost IS NULL THEN 'total_cost' WHEN invoice_section IS NULL THEN 'invoice_section' END IS NULL AS valid,
       CASE WHEN id IS NULL THEN 'id' WHEN subscription_id IS NULL THEN 'subscription_id' WHEN date IS NULL THEN 'date'
            WHEN total_cost IS NULL THEN 'total_cost' WHEN invoice_section IS NULL THEN 'invoice_section' END AS reject_reason
FROM usage_lines
