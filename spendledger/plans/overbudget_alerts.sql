WITH summary AS ({subscription_summary}),
recent AS (
    SELECT subscription_id FROM notices WHERE type IN ('overbudget', 'time-based', 'usage-alert')
    GROUP BY 1 HAVING arg_max(time_created, id)::DATE >= DATE '2026-04-01'
),
reminded AS ({expiry_reminders})
SELECT subscription_id,
       CASE WHEN allocated = 0 THEN 'Infinity'::DOUBLE ELSE round_even(100 * total_cost / allocated, 2)::DOUBLE END AS percentage
FROM summary
WHERE NOT abolished AND status IN ('Enabled', 'PastDue') AND total_cost > allocated
  AND subscription_id NOT IN (SELECT subscription_id FROM recent)
  AND subscription_id NOT IN (SELECT subscription_id FROM reminded)
