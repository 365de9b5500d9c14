WITH registered AS (SELECT DISTINCT subscription_id FROM subscriptions),
valid_usage AS (
    SELECT * FROM usage_lines WHERE id IS NOT NULL AND subscription_id IS NOT NULL AND date IS NOT NULL
      AND total_cost IS NOT NULL AND invoice_section IS NOT NULL
)
SELECT 'subscriptions' AS table_name, 'pk' AS rule, 'subscription_id' AS column_name, subscription_id AS key_value, count(*) AS n
FROM subscriptions GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'desired_states', 'pk', 'id', id::VARCHAR, count(*) FROM desired_states GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'persistence_log', 'pk', 'id', id::VARCHAR, count(*) FROM persistence_log GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'approvals', 'pk', 'id', id::VARCHAR, count(*) FROM approvals GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'allocations', 'pk', 'id', id::VARCHAR, count(*) FROM allocations GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'funding_lines', 'pk', 'id', id::VARCHAR, count(*) FROM funding_lines GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'recoveries', 'pk', 'id', id::VARCHAR, count(*) FROM recoveries GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'notices', 'pk', 'id', id::VARCHAR, count(*) FROM notices GROUP BY 4 HAVING count(*) > 1
UNION ALL SELECT 'approvals', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM approvals
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'allocations', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM allocations
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'persistence_log', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM persistence_log
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'desired_states', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM desired_states
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'funding_lines', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM funding_lines
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'recoveries', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM recoveries
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'notices', 'fk', 'subscription_id', id::VARCHAR, count(*) FROM notices
    WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'usage_lines', 'fk', 'subscription_id', id, count(*) FROM valid_usage
    WHERE subscription_id NOT IN (SELECT subscription_id FROM registered) GROUP BY 4
UNION ALL SELECT 'recoveries', 'fk', 'finance_id', id::VARCHAR, count(*) FROM recoveries
    WHERE finance_id NOT IN (SELECT id FROM funding_lines) GROUP BY 4
UNION ALL SELECT 'usage_lines', 'not_null', 'id', id, count(*) FROM usage_lines WHERE id IS NULL GROUP BY 4
UNION ALL SELECT 'usage_lines', 'not_null', 'subscription_id', id, count(*) FROM usage_lines WHERE subscription_id IS NULL GROUP BY 4
UNION ALL SELECT 'usage_lines', 'not_null', 'date', id, count(*) FROM usage_lines WHERE date IS NULL GROUP BY 4
UNION ALL SELECT 'usage_lines', 'not_null', 'total_cost', id, count(*) FROM usage_lines WHERE total_cost IS NULL GROUP BY 4
UNION ALL SELECT 'usage_lines', 'not_null', 'invoice_section', id, count(*) FROM usage_lines WHERE invoice_section IS NULL GROUP BY 4
UNION ALL SELECT 'approvals', 'enum', 'currency', id::VARCHAR, count(*) FROM approvals
    WHERE currency IS DISTINCT FROM 'GBP' GROUP BY 4
UNION ALL SELECT 'allocations', 'enum', 'currency', id::VARCHAR, count(*) FROM allocations
    WHERE currency IS DISTINCT FROM 'GBP' GROUP BY 4
UNION ALL SELECT 'desired_states', 'enum', 'reason', id::VARCHAR, count(*) FROM desired_states
    WHERE reason IS NOT NULL AND reason NOT IN ('EXPIRED', 'OVER_BUDGET', 'OVER_BUDGET_AND_EXPIRED') GROUP BY 4
UNION ALL SELECT 'status_reports', 'enum', 'state', report_id::VARCHAR, count(*) FROM status_reports
    WHERE state IS NULL OR state NOT IN ('Enabled', 'Disabled', 'PastDue', 'Warned', 'Expired', 'Deleted') GROUP BY 4
