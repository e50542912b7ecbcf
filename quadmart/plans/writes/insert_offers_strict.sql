WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'new_offer'
),
typed AS (
    SELECT *,
           try_cast(regexp_extract(body->>'amount', '^-?\d{1,13}(\.\d\d?)?$') AS DECIMAL(15, 2)) AS amount,
           CASE WHEN NOT json_exists(body, 'offered_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'offered_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS offered_at,
           CASE WHEN NOT json_exists(body, 'status') THEN 'Pendiente' ELSE
               body->>'status' END AS status,
           coalesce(amount IS NOT NULL AND offered_at IS NOT NULL
               AND length(status) <= 15, false) AS conforms
    FROM sent
),
alone AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN (user_id IN (SELECT user_id FROM accounts WHERE is_buyer)) IS NOT TRUE
                    THEN 'unknown_buyer'
                WHEN (listing_id IN (SELECT listing_id FROM listings)) IS NOT TRUE
                    THEN 'unknown_listing'
                WHEN amount <= 0 OR status NOT IN ('Pendiente', 'Aceptada', 'Rechazada')
                    THEN 'failed_check'
           END AS fault
    FROM typed
),
judged AS (
    SELECT *,
           coalesce(fault, if(count(fault) OVER (PARTITION BY batch_id) > 0, 'batch_refused', NULL))
               AS reason
    FROM alone
)
SELECT request_id, batch_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(offer_id), 0) FROM offers)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS offer_id,
       if(reason IS NULL, amount, NULL) AS amount,
       if(reason IS NULL, offered_at, NULL) AS offered_at,
       if(reason IS NULL, status, NULL) AS status
FROM judged
