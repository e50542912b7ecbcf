WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'new_loan'
),
typed AS (
    SELECT *,
           CASE WHEN NOT json_exists(body, 'requested_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'requested_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS requested_at,
           try_cast(regexp_extract(body->>'started_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS started_at,
           try_cast(regexp_extract(body->>'due_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS due_at,
           try_cast(regexp_extract(body->>'returned_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) AS returned_at,
           CASE WHEN NOT json_exists(body, 'status') THEN 'Solicitado' ELSE
               body->>'status' END AS status,
           coalesce(requested_at IS NOT NULL AND due_at IS NOT NULL AND length(status) <= 15
               AND (started_at IS NULL) = ((body->>'started_at') IS NULL)
               AND (returned_at IS NULL) = ((body->>'returned_at') IS NULL), false) AS conforms
    FROM sent
),
judged AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN (user_id IN (SELECT user_id FROM accounts WHERE is_buyer)) IS NOT TRUE
                    THEN 'unknown_buyer'
                WHEN (listing_id IN (SELECT listing_id FROM listings)) IS NOT TRUE
                    THEN 'unknown_listing'
                WHEN started_at <= requested_at OR due_at < started_at OR returned_at < started_at
                    OR status NOT IN ('Solicitado', 'Activo', 'Devuelto', 'Demorado')
                    THEN 'failed_check'
           END AS reason
    FROM typed
)
SELECT request_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(loan_id), 0) FROM loans)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS loan_id,
       if(reason IS NULL, requested_at, NULL) AS requested_at,
       if(reason IS NULL, started_at, NULL) AS started_at,
       if(reason IS NULL, due_at, NULL) AS due_at,
       if(reason IS NULL, returned_at, NULL) AS returned_at,
       if(reason IS NULL, status, NULL) AS status,
       if(reason IS NULL, 'El comprador ID ' || user_id
           || ' solicitó en préstamo la publicación ID ' || listing_id
           || '. Fecha pactada de devolución: '
           || strftime(due_at, '%Y-%m-%d %H:%M'), NULL) AS audit_detail
FROM judged
