WITH log AS ({detect_detail_changes}),
names AS (SELECT subscription_id, arg_max(display_name, struct_pack(t := received_at, r := report_id)) AS name FROM log GROUP BY 1)
SELECT f.subscription_id, n.name, f.id, f.time_created, f.amount
FROM funding_lines f JOIN names n USING (subscription_id)
WHERE f.time_created > TIMESTAMPTZ '2026-02-01 00:00:00+00'
