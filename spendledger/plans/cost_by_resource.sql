WITH rows AS (
    SELECT date_trunc('month', date)::DATE AS period, total_cost,
           nullif(regexp_extract(resource_id, '/providers/([^/]+/[^/]+)', 1), '') AS resource_type,
           consumed_service, resource_location, resource_group
    FROM ({usage_store}) WHERE date >= DATE '2025-10-01' AND date < DATE '2026-04-01'
)
SELECT 'resource_type' AS dimension, resource_type AS value, period, sum(total_cost) AS amount FROM rows GROUP BY 2, 3
UNION ALL SELECT 'service', consumed_service, period, sum(total_cost) FROM rows GROUP BY 2, 3
UNION ALL SELECT 'location', resource_location, period, sum(total_cost) FROM rows GROUP BY 2, 3
UNION ALL SELECT 'resource_group', resource_group, period, sum(total_cost) FROM rows GROUP BY 2, 3
