WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'apply_sanction'
),
typed AS (
    SELECT *,
           body->>'motive' AS motive,
           try_cast(regexp_extract(body->>'fine', '^-?\d{1,8}(\.\d\d?)?$') AS DECIMAL(10, 2)) AS fine,
           coalesce(length(motive) <= 255
               AND (fine IS NULL) = ((body->>'fine') IS NULL), false) AS conforms
    FROM sent
),
judged AS (
    SELECT typed.*, buyer_id, lent.status AS stored_status,
           CASE WHEN (user_id IN (SELECT user_id FROM accounts WHERE is_admin)) IS NOT TRUE
                    THEN 'unknown_admin'
                WHEN lent.loan_id IS NULL THEN 'unknown_loan'
                WHEN received_at <= due_at THEN 'not_yet_due'
                WHEN NOT conforms THEN 'bad_payload'
                WHEN (buyer_id IN (SELECT user_id FROM accounts)) IS NOT TRUE
                    THEN 'unknown_borrower'
                WHEN fine < 0 THEN 'failed_check'
           END AS reason
    FROM typed
    LEFT JOIN (SELECT DISTINCT * FROM loans) AS lent ON lent.loan_id = typed.loan_id
)
SELECT request_id, loan_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(sanction_id), 0) FROM sanctions)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS sanction_id,
       if(reason IS NULL, buyer_id, NULL) AS borrower_id,
       if(reason IS NULL, motive, NULL) AS motive,
       if(reason IS NULL, fine, NULL) AS fine,
       if(reason IS NULL, received_at, NULL) AS started_at,
       if(reason IS NULL, 'Vigente', NULL) AS status,
       if(bool_or(reason IS NULL) OVER (PARTITION BY loan_id), 'Demorado', stored_status)
           AS loan_status
FROM judged
