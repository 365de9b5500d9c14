WITH summary AS ({subscription_summary}),
last AS (
    SELECT subscription_id, arg_max(time_created, id)::DATE AS last FROM notices WHERE type = 'time-based' GROUP BY 1
),
c AS (
    SELECT s.*, l.last FROM summary s LEFT JOIN last l USING (subscription_id)
    WHERE NOT s.abolished AND s.status IN ('Enabled', 'PastDue') AND s.approved_to <= DATE '2026-04-01' + 30
)
SELECT subscription_id, datediff('day', DATE '2026-04-01', approved_to) AS days_left FROM c
WHERE CASE WHEN approved_to < DATE '2026-04-01'
           THEN status = 'Enabled' AND (last IS NULL OR last < DATE '2026-04-01')
           ELSE (approved_to <= DATE '2026-04-01' + 1 AND (last IS NULL OR last < approved_to - 1))
             OR (approved_to <= DATE '2026-04-01' + 7 AND (last IS NULL OR last < approved_to - 7))
             OR (approved_to <= DATE '2026-04-01' + 30 AND (last IS NULL OR last < approved_to - 30)) END
