WITH summary AS ({subscription_summary}),
flags AS (
    SELECT *,
           NOT coalesce(always_on, false) AND (approved_to IS NULL OR approved_to <= DATE '2026-04-01') AS expired,
           NOT coalesce(always_on, false) AND allocated + 0.001 < total_cost AS over
    FROM summary WHERE NOT abolished
)
SELECT subscription_id, name,
       CASE WHEN expired AND over THEN 'OVER_BUDGET_AND_EXPIRED' WHEN expired THEN 'EXPIRED' ELSE 'OVER_BUDGET' END AS reason,
       approved_to, allocated, total_cost, allocated - total_cost AS remaining
FROM flags WHERE expired OR over
