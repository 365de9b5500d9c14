-- Status reports with every U+0000 replaced by the text NUL, role fields included.
SELECT report_id, batch_id, received_at, replace(subscription_id, chr(0), 'NUL') AS subscription_id,
       replace(display_name, chr(0), 'NUL') AS display_name, replace(state, chr(0), 'NUL') AS state,
       list_transform(role_assignments, lambda r: CASE WHEN r IS NULL THEN NULL ELSE struct_pack(
           role_definition_id := replace(r.role_definition_id, chr(0), 'NUL'),
           role_name := replace(r.role_name, chr(0), 'NUL'),
           principal_id := replace(r.principal_id, chr(0), 'NUL'),
           display_name := replace(r.display_name, chr(0), 'NUL'),
           mail := replace(r.mail, chr(0), 'NUL'),
           scope := replace(r.scope, chr(0), 'NUL')) END) AS role_assignments
FROM status_reports
