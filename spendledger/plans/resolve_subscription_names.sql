SELECT DISTINCT n.display_name AS name, l.subscription_id
FROM (SELECT DISTINCT display_name FROM ({cleaned_reports})) n
JOIN ({latest_reports}) l ON l.display_name = n.display_name
