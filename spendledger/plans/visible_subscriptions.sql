WITH mails AS (
    SELECT DISTINCT l.subscription_id, u.r.mail AS username
    FROM ({latest_reports}) l, LATERAL (SELECT unnest(l.role_assignments) AS r) u
    WHERE u.r.mail IS NOT NULL AND u.r.mail <> ''
)
SELECT DISTINCT username, subscription_id FROM mails WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)
