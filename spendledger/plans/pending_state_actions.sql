WITH wanted AS (SELECT subscription_id, arg_max(active, id) AS active FROM desired_states GROUP BY 1),
seen AS (SELECT subscription_id, arg_max(state, report_id) AS state FROM status_reports GROUP BY 1)
SELECT s.subscription_id,
       CASE WHEN NOT w.active AND o.state IN ('Enabled', 'PastDue') THEN 'Disabled'
            WHEN w.active AND o.state IN ('Disabled', 'Warned', 'Expired') THEN 'Enabled' END AS desired_state
FROM subscriptions s JOIN wanted w USING (subscription_id) JOIN seen o USING (subscription_id)
WHERE NOT s.abolished
  AND ((NOT w.active AND o.state IN ('Enabled', 'PastDue')) OR (w.active AND o.state IN ('Disabled', 'Warned', 'Expired')))
