WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'update_loan'
),
typed AS (
    SELECT *,
           body->>'status' AS status,
           try_cast(regexp_extract(body->>'due_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS due_at,
           try_cast(regexp_extract(body->>'returned_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS returned_at,
           coalesce((NOT json_exists(body, 'status') OR length(status) <= 15)
               AND (NOT json_exists(body, 'due_at') OR due_at IS NOT NULL)
               AND (returned_at IS NULL) = ((body->>'returned_at') IS NULL), false) AS conforms
    FROM sent
),
latest AS (
    SELECT loan_id,
           arg_max([status], (received_at, request_id))
               FILTER (json_exists(body, 'status')) AS sent_status,
           arg_max([due_at], (received_at, request_id))
               FILTER (json_exists(body, 'due_at')) AS sent_due_at,
           arg_max([returned_at], (received_at, request_id))
               FILTER (json_exists(body, 'returned_at')) AS sent_returned_at
    FROM typed
    WHERE conforms
    GROUP BY loan_id
),
merged AS (
    SELECT lent.*,
           if(sent_status IS NULL, status, sent_status[1]) AS new_status,
           if(sent_due_at IS NULL, due_at, sent_due_at[1]) AS new_due_at,
           if(sent_returned_at IS NULL, returned_at, sent_returned_at[1]) AS new_returned_at,
           CASE WHEN latest.loan_id IS NULL THEN 'untouched'
                WHEN started_at <= requested_at OR new_due_at < started_at
                    OR new_returned_at < started_at
                    OR new_status NOT IN ('Solicitado', 'Activo', 'Devuelto', 'Demorado')
                    THEN 'refused'
                ELSE 'updated' END AS outcome
    FROM (SELECT DISTINCT * FROM loans) AS lent
    LEFT JOIN latest ON latest.loan_id = lent.loan_id
)
SELECT loan_id,
       if(outcome = 'updated', new_status, status) AS status,
       if(outcome = 'updated', new_due_at, due_at) AS due_at,
       if(outcome = 'updated', new_returned_at, returned_at) AS returned_at,
       outcome
FROM merged
