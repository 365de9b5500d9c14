WITH summary AS ({subscription_summary}),
flags AS (
    SELECT *,
           NOT coalesce(always_on, false) AND (approved_to IS NULL OR approved_to <= DATE '2026-04-01') AS expired,
           NOT coalesce(always_on, false) AND allocated + 0.001 < total_cost AS over
    FROM summary
),
reasons AS (
    SELECT *, CASE WHEN expired AND over THEN 'OVER_BUDGET_AND_EXPIRED' WHEN expired THEN 'EXPIRED'
                   WHEN over THEN 'OVER_BUDGET' END AS reason FROM flags
)
SELECT subscription_id, reason IS NULL AS active, reason FROM reasons
WHERE (reason IS NOT NULL AND NOT (coalesce(desired_status = false, false) AND desired_status_info IS NOT DISTINCT FROM reason))
   OR (reason IS NULL AND (desired_status IS NULL OR desired_status = false))
