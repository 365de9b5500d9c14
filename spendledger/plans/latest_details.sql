SELECT s.subscription_id, r.display_name AS name, r.state, r.role_assignments, r.report_id
FROM subscriptions s LEFT JOIN ({latest_reports}) r USING (subscription_id)
