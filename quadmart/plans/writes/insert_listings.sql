WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'new_listing'
),
typed AS (
    SELECT *,
           body->>'item_type' AS item_type,
           body->>'title' AS title,
           body->>'description' AS description,
           CASE WHEN NOT json_exists(body, 'listed_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'listed_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS listed_at,
           CASE WHEN NOT json_exists(body, 'status') THEN 'Activa' ELSE
               body->>'status' END AS status,
           coalesce(length(item_type) <= 20 AND length(title) <= 150 AND listed_at IS NOT NULL
               AND length(status) <= 20, false) AS conforms
    FROM sent
),
judged AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN (user_id IN (SELECT user_id FROM accounts WHERE is_seller)) IS NOT TRUE
                    THEN 'unknown_seller'
                WHEN item_type NOT IN ('Producto', 'Servicio')
                    OR status NOT IN ('Activa', 'Pausada', 'Bloqueada', 'Finalizada')
                    THEN 'failed_check'
           END AS reason
    FROM typed
)
SELECT request_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(listing_id), 0) FROM listings)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS listing_id,
       if(reason IS NULL, user_id, NULL) AS seller_id,
       if(reason IS NULL, item_type, NULL) AS item_type,
       if(reason IS NULL, title, NULL) AS title,
       if(reason IS NULL, description, NULL) AS description,
       if(reason IS NULL, listed_at, NULL) AS listed_at,
       if(reason IS NULL, status, NULL) AS status
FROM judged
