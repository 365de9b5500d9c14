WITH summary AS ({subscription_summary}),
flags AS (
    SELECT subscription_id,
           NOT coalesce(always_on, false) AND (approved_to IS NULL OR approved_to <= DATE '2026-04-01') AS expired,
           NOT coalesce(always_on, false) AND allocated + 0.001 < total_cost AS over
    FROM summary
)
SELECT subscription_id,
       NOT (expired OR over) AS active,
       CASE WHEN expired AND over THEN 'OVER_BUDGET_AND_EXPIRED' WHEN expired THEN 'EXPIRED'
            WHEN over THEN 'OVER_BUDGET' END AS reason
FROM flags
