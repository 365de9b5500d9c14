WITH cleaned AS (
    SELECT report_id, replace(subscription_id, chr(0), 'NUL') AS subscription_id,
           replace(display_name, chr(0), 'NUL') AS display_name, replace(state, chr(0), 'NUL') AS state,
           list_transform(role_assignments, lambda r: CASE WHEN r IS NULL THEN NULL ELSE struct_pack(
               role_definition_id := replace(r.role_definition_id, chr(0), 'NUL'),
               role_name := replace(r.role_name, chr(0), 'NUL'),
               principal_id := replace(r.principal_id, chr(0), 'NUL'),
               display_name := replace(r.display_name, chr(0), 'NUL'),
               mail := replace(r.mail, chr(0), 'NUL'),
               scope := replace(r.scope, chr(0), 'NUL')) END) AS role_assignments,
           received_at
    FROM status_reports
),
paired AS (
    SELECT *, lag(report_id) OVER w AS prev_id, lag(display_name) OVER w AS prev_name,
           lag(state) OVER w AS prev_state, lag(role_assignments) OVER w AS prev_roles
    FROM cleaned WINDOW w AS (PARTITION BY subscription_id ORDER BY report_id)
)
SELECT report_id, subscription_id, display_name, state, role_assignments, received_at FROM paired
WHERE prev_id IS NULL OR display_name IS DISTINCT FROM prev_name OR state IS DISTINCT FROM prev_state
   OR role_assignments IS DISTINCT FROM prev_roles
