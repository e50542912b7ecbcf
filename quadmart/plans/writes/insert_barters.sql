WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'new_barter'
),
typed AS (
    SELECT *,
           CASE WHEN NOT json_exists(body, 'proposed_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'proposed_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS proposed_at,
           CASE WHEN NOT json_exists(body, 'status') THEN 'Pendiente' ELSE
               body->>'status' END AS status,
           coalesce(proposed_at IS NOT NULL AND length(status) <= 15, false) AS conforms
    FROM sent
),
judged AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN (user_id IN (SELECT user_id FROM accounts WHERE is_buyer)) IS NOT TRUE
                    THEN 'unknown_buyer'
                WHEN (listing_id IN (SELECT listing_id FROM listings)) IS NOT TRUE
                    THEN 'unknown_listing'
                WHEN (offered_listing_id IN (SELECT listing_id FROM listings)) IS NOT TRUE
                    THEN 'unknown_listing'
                WHEN listing_id = offered_listing_id
                    OR status NOT IN ('Pendiente', 'Aceptado', 'Rechazado') THEN 'failed_check'
           END AS reason
    FROM typed
)
SELECT request_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(barter_id), 0) FROM barters)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS barter_id,
       if(reason IS NULL, proposed_at, NULL) AS proposed_at,
       if(reason IS NULL, status, NULL) AS status,
       if(reason IS NULL, 'Trueque iniciado por comprador ID ' || user_id
           || ' ofreciendo publicación ' || offered_listing_id
           || ' por la publicación ' || listing_id, NULL) AS audit_detail
FROM judged
