WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind = 'new_purchase'
),
typed AS (
    SELECT *,
           try_cast(regexp_extract(body->>'amount', '^-?\d{1,13}(\.\d\d?)?$') AS DECIMAL(15, 2)) AS amount,
           body->>'payment_method' AS payment_method,
           CASE WHEN NOT json_exists(body, 'purchased_at') THEN received_at ELSE
               try_cast(regexp_extract(body->>'purchased_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$')
                    AS TIMESTAMP) END AS purchased_at,
           coalesce(amount IS NOT NULL AND length(payment_method) <= 50
               AND purchased_at IS NOT NULL, false) AS conforms
    FROM sent
),
supply AS (
    SELECT listing_id,
           CASE WHEN item_type = 'Producto' AND goods.n > 1 THEN 'ambiguous_detail'
                WHEN item_type = 'Servicio' AND hours.n > 1 THEN 'ambiguous_detail'
                WHEN item_type = 'Producto' AND coalesce(stock, 0) <= 0 THEN 'out_of_stock'
                WHEN item_type = 'Servicio' AND replace(coalesce(availability, ''), ' ', '') = ''
                    THEN 'no_availability' END AS shortfall
    FROM listings
    LEFT JOIN (SELECT listing_id, count(*) AS n, max(stock) AS stock
               FROM products GROUP BY listing_id) AS goods USING (listing_id)
    LEFT JOIN (SELECT listing_id, count(*) AS n, max(availability) AS availability
               FROM services GROUP BY listing_id) AS hours USING (listing_id)
),
judged AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN (user_id IN (SELECT user_id FROM accounts WHERE is_buyer)) IS NOT TRUE
                    THEN 'unknown_buyer'
                WHEN (listing_id IN (SELECT listing_id FROM listings)) IS NOT TRUE
                    THEN 'unknown_listing'
                WHEN shortfall IS NOT NULL THEN shortfall
                WHEN amount <= 0 THEN 'failed_check'
           END AS reason
    FROM typed
    LEFT JOIN supply USING (listing_id)
)
SELECT request_id, reason,
       if(reason IS NULL, (SELECT coalesce(max(purchase_id), 0) FROM purchases)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id), NULL) AS purchase_id,
       if(reason IS NULL, amount, NULL) AS amount,
       if(reason IS NULL, payment_method, NULL) AS payment_method,
       if(reason IS NULL, purchased_at, NULL) AS purchased_at
FROM judged
