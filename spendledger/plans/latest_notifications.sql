SELECT subscription_id, max(id) AS id, arg_max(type, id) AS type, arg_max(time_created, id) AS time_created,
       arg_max_null(extra_info, id) AS extra_info
FROM notices WHERE type = 'time-based' GROUP BY subscription_id
