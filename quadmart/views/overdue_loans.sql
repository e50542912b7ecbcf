WITH late AS (
    SELECT loan_id, full_name AS debtor, title, due_at,
           datediff(to_date(TIMESTAMP_NTZ '{as_of}'), to_date(due_at)) AS days_late
    FROM {loan} AS lent
    JOIN {buyer} USING (buyer_id)
    JOIN {account} ON user_id = buyer_id
    JOIN {listing} USING (listing_id)
    WHERE lent.status = 'Activo' AND due_at < TIMESTAMP_NTZ '{as_of}'
),
ranks AS (
    SELECT days_late, sum(count(*)) OVER (ORDER BY days_late DESC) - count(*) + 1 AS late_rank
    FROM late
    GROUP BY days_late
)
SELECT loan_id, debtor, title, due_at, days_late, late_rank
FROM late JOIN ranks USING (days_late)
