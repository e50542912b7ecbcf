WITH late AS (
    SELECT DISTINCT loan_id, full_name AS debtor, title, due_at,
           (DATE '2026-08-31' - due_at::DATE)::INTEGER AS days_late
    FROM loans
    JOIN accounts ON user_id = buyer_id AND is_buyer
    JOIN listings USING (listing_id)
    WHERE loans.status = 'Activo' AND due_at < TIMESTAMP '2026-08-31 10:00:00'
)
SELECT *, rank() OVER (ORDER BY days_late DESC) AS late_rank
FROM late
