WITH u AS (SELECT max(upload_id) AS id FROM usage_uploads WHERE kind = 'regular'),
r AS (SELECT DISTINCT start_date, end_date FROM usage_uploads WHERE upload_id = (SELECT id FROM u)),
valid AS (
    SELECT * FROM usage_lines
    WHERE id IS NOT NULL AND subscription_id IS NOT NULL AND date IS NOT NULL
      AND total_cost IS NOT NULL AND invoice_section IS NOT NULL
)
SELECT upload_id, id, subscription_id, date, cost, amortised_cost, total_cost, monthly_upload FROM valid
WHERE (upload_id < (SELECT id FROM u) AND (date < (SELECT start_date FROM r) OR date > (SELECT end_date FROM r)))
   OR upload_id = (SELECT id FROM u)
