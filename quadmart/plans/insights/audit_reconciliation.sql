WITH trade(kind, id, happened_at) AS (
    SELECT 'purchase', purchase_id, purchased_at FROM purchases
    UNION SELECT 'loan', loan_id, requested_at FROM loans
    UNION SELECT 'barter', barter_id, proposed_at FROM barters
),
mentions(kind, id, logged_at) AS (
    SELECT 'purchase', purchase_id, logged_at FROM audit_log
    UNION ALL SELECT 'loan', loan_id, logged_at FROM audit_log
    UNION ALL SELECT 'barter', barter_id, logged_at FROM audit_log
),
logged AS (
    SELECT kind, id, happened_at, count(logged_at) AS n, min(logged_at) AS first_logged_at
    FROM trade
    LEFT JOIN mentions USING (kind, id)
    GROUP BY ALL
)
SELECT kind, date_trunc('month', happened_at)::DATE AS month_start,
       count(*) AS transaction_count,
       count(*) FILTER (n = 0) AS unlogged,
       count(*) FILTER (n = 1) AS logged_once,
       count(*) FILTER (n > 1) AS logged_repeatedly,
       max(date_diff('second', happened_at, first_logged_at)) AS max_delay_seconds
FROM logged
GROUP BY ALL
