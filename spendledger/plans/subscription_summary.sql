WITH store AS ({usage_store}),
spend AS (
    SELECT subscription_id, min(date) AS first_usage, max(date) AS latest_usage,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(amortised_cost), 0) AS amortised_cost,
           coalesce(sum(total_cost), 0) AS total_cost
    FROM store GROUP BY subscription_id
),
report AS (
    SELECT subscription_id,
           replace(display_name, chr(0), 'NUL') AS name,
           replace(state, chr(0), 'NUL') AS status,
           list_transform(role_assignments, lambda r: CASE WHEN r IS NULL THEN NULL ELSE struct_pack(
               role_definition_id := replace(r.role_definition_id, chr(0), 'NUL'),
               role_name := replace(r.role_name, chr(0), 'NUL'),
               principal_id := replace(r.principal_id, chr(0), 'NUL'),
               display_name := replace(r.display_name, chr(0), 'NUL'),
               mail := replace(r.mail, chr(0), 'NUL'),
               scope := replace(r.scope, chr(0), 'NUL')) END) AS role_assignments
    FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY report_id DESC) rn FROM status_reports)
    WHERE rn = 1
),
appr AS (
    SELECT subscription_id, min(date_from) AS approved_from, max(date_to) AS approved_to, sum(amount) AS approved
    FROM approvals GROUP BY subscription_id
),
alloc AS (SELECT subscription_id, sum(amount) AS allocated FROM allocations GROUP BY subscription_id),
pers AS (
    SELECT subscription_id, always_on FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY id DESC) rn FROM persistence_log) WHERE rn = 1
),
want AS (
    SELECT subscription_id, active, reason FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY id DESC) rn FROM desired_states) WHERE rn = 1
)
SELECT s.subscription_id, s.abolished, r.name, r.role_assignments, r.status,
       a.approved_from, a.approved_to, coalesce(a.approved, 0) AS approved, coalesce(l.allocated, 0) AS allocated,
       coalesce(u.cost, 0) AS cost, coalesce(u.amortised_cost, 0) AS amortised_cost, coalesce(u.total_cost, 0) AS total_cost,
       u.first_usage, u.latest_usage, p.always_on, w.active AS desired_status, w.reason AS desired_status_info
FROM subscriptions s
LEFT JOIN report r USING (subscription_id)
LEFT JOIN appr a USING (subscription_id)
LEFT JOIN alloc l USING (subscription_id)
LEFT JOIN spend u USING (subscription_id)
LEFT JOIN pers p USING (subscription_id)
LEFT JOIN want w USING (subscription_id)
