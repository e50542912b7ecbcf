WITH judged AS (
    SELECT DISTINCT loan_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM accounts WHERE is_admin) THEN 'bad_value'
                WHEN buyer_id NOT IN (SELECT user_id FROM accounts) THEN 'no_parent' END AS reason
    FROM loans
    ANTI JOIN sanctions USING (loan_id)
    WHERE status = 'Demorado' AND buyer_id IS NOT NULL
)
SELECT loan_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(sanction_id), 0) FROM sanctions)
           + row_number() OVER (PARTITION BY reason ORDER BY loan_id), NULL) AS new_id
FROM judged
