SELECT report_id, subscription_id, display_name, state, role_assignments FROM ({cleaned_reports})
