WITH log AS ({detect_detail_changes}),
names AS (SELECT subscription_id, arg_max(display_name, struct_pack(t := received_at, r := report_id)) AS name FROM log GROUP BY 1)
SELECT e.subscription_id, n.name, e.id, e.type, e.time_created, e.extra_info
FROM notices e JOIN names n USING (subscription_id)
WHERE e.type <> 'summary' AND e.time_created > TIMESTAMPTZ '2026-02-01 00:00:00+00'
