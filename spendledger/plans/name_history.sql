SELECT report_id, subscription_id, display_name FROM ({detect_detail_changes}) ORDER BY subscription_id, report_id
