WITH t AS ({desired_state_transitions}),
prev AS (SELECT subscription_id, arg_max_null(reason, id) AS previous_reason FROM desired_states GROUP BY 1)
SELECT t.subscription_id,
       CASE WHEN t.active THEN 'subscription enabled' ELSE 'subscription disabled' END AS type,
       t.reason, p.previous_reason
FROM t LEFT JOIN prev p USING (subscription_id)
WHERE t.active OR p.previous_reason IS NULL
