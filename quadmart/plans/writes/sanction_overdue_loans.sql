WITH overdue AS (
    SELECT DISTINCT loan_id, user_id, (SELECT min(user_id) FROM accounts WHERE is_admin) AS admin_id
    FROM loans
    JOIN accounts ON user_id = buyer_id AND is_buyer
    JOIN listings USING (listing_id)
    WHERE loans.status = 'Activo' AND due_at < TIMESTAMP '2026-08-31 10:00:00'
),
owing AS (SELECT user_id, sum(fine) AS owed FROM sanctions WHERE status = 'Vigente' GROUP BY user_id)
SELECT loan_id,
       (SELECT coalesce(max(sanction_id), 0) FROM sanctions) + row_number() OVER (ORDER BY loan_id)
           AS sanction_id,
       user_id, admin_id,
       15000::DECIMAL(10, 2) AS fine,
       TIMESTAMP '2026-08-31 10:00:00' AS started_at,
       'Vigente' AS status,
       (coalesce(owed, 0) + 15000 * count(*) OVER (PARTITION BY user_id))::DECIMAL(20, 2) AS open_fines
FROM overdue
LEFT JOIN owing USING (user_id)
WHERE admin_id IS NOT NULL
