WITH due AS (
    SELECT subscription_id, 'time-based' AS type FROM ({expiry_reminders})
    UNION ALL SELECT subscription_id, 'overbudget' FROM ({overbudget_alerts})
    UNION ALL SELECT subscription_id, type FROM ({state_transition_notices})
),
rec AS ({notification_recipients}),
names AS ({latest_names})
SELECT d.subscription_id, d.type,
       CASE d.type WHEN 'time-based' THEN 'Expiry reminder: ' WHEN 'overbudget' THEN 'Over budget: '
                   WHEN 'subscription disabled' THEN 'Subscription disabled: ' WHEN 'subscription enabled' THEN 'Subscription enabled: '
                   ELSE '' END || coalesce(nullif(n.display_name, ''), d.subscription_id) AS subject,
       CASE WHEN len(coalesce(r.recipients, []::VARCHAR[])) = 0 THEN []::VARCHAR[] ELSE r.recipients END AS recipients,
       len(coalesce(r.recipients, []::VARCHAR[])) > 0 AS deliverable
FROM due d LEFT JOIN names n USING (subscription_id) LEFT JOIN rec r USING (subscription_id)
