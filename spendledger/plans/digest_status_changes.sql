WITH log AS ({detect_detail_changes}),
w AS (
    SELECT subscription_id, arg_min(struct_pack(n := display_name, s := state), report_id) AS old,
           arg_max(struct_pack(n := display_name, s := state), report_id) AS new
    FROM log WHERE received_at > TIMESTAMPTZ '2026-02-01 00:00:00+00'
      AND subscription_id IN (SELECT subscription_id FROM subscriptions)
    GROUP BY 1
)
SELECT subscription_id, old.n AS old_name, new.n AS new_name, old.s AS old_state, new.s AS new_state
FROM w WHERE old.n IS DISTINCT FROM new.n OR old.s IS DISTINCT FROM new.s
