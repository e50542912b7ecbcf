WITH listed AS (
-- include insert_listings
),
adverts AS (
    SELECT listing_id, item_type FROM listings
    UNION ALL
    SELECT listing_id, item_type FROM listed WHERE reason IS NULL
),
sent AS (
    SELECT DISTINCT f.request_id, kind, kind = 'new_product' AS is_product,
           if(listing_request_id IS NULL, f.listing_id, listed.listing_id) AS named_id,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM followup_requests f
    ANTI JOIN write_requests USING (request_id)
    LEFT JOIN listed ON listed.request_id = listing_request_id
    WHERE kind IN ('new_product', 'new_service')
),
typed AS (
    SELECT *,
           list_filter(json_keys(body),
                       lambda k: json_type(body, '$."' || k || '"') NOT IN ('VARCHAR', 'NULL')) AS odd,
           try_cast(if(is_product, regexp_extract(body->>'price', '^-?\d{1,13}(\.\d\d?)?$'),
                       regexp_extract(body->>'hourly_rate', '^-?\d{1,8}(\.\d\d?)?$'))
                    AS DECIMAL(15, 2)) AS asked,
           try_cast(regexp_extract(body->>'rating', '^-?\d{1,2}(\.\d)?$') AS DECIMAL(3, 1)) AS stars,
           try_cast(regexp_extract(body->>'stock', '^-?\d+$') AS INTEGER) AS stock,
           body->>'item_condition' AS item_condition,
           body->>'modality' AS modality,
           body->>'availability' AS availability,
           coalesce(asked IS NOT NULL AND (stars IS NULL) = ((body->>'rating') IS NULL) AND if(is_product,
               stock IS NOT NULL AND length(item_condition) <= 10
                   AND NOT odd && ['price', 'rating', 'item_condition', 'stock'],
               length(modality) <= 20 AND length(availability) <= 255
                   AND NOT odd && ['hourly_rate', 'rating', 'modality', 'availability']), false) AS conforms
    FROM sent
),
judged AS (
    SELECT *,
           CASE WHEN NOT conforms THEN 'bad_payload'
                WHEN listing_id IS NULL THEN 'unknown_listing'
                WHEN asked <= 0 OR stars NOT BETWEEN 0 AND 10 OR if(is_product,
                        stock < 0 OR item_condition NOT IN ('NUEVO', 'USADO'),
                        modality NOT IN ('Presencial', 'Virtual'))
                    THEN 'failed_check'
           END AS reason
    FROM typed LEFT JOIN adverts ON listing_id = named_id
),
supply AS (
    SELECT listing_id, item_type, count(*) = 1 AND bool_and(available) AS is_ready
    FROM (
        SELECT listing_id, 'Producto' AS item_type, stock > 0 AS available FROM products
        UNION ALL
        SELECT listing_id, 'Servicio', replace(availability, ' ', '') <> '' FROM services
        UNION ALL
        SELECT listing_id, if(is_product, 'Producto', 'Servicio'),
               if(is_product, stock > 0, replace(availability, ' ', '') <> '')
        FROM judged WHERE reason IS NULL
    )
    GROUP BY ALL
)
SELECT request_id, kind, listing_id, reason,
       if(reason IS NULL,
          if(is_product, (SELECT coalesce(max(product_id), 0) FROM products),
             (SELECT coalesce(max(service_id), 0) FROM services))
              + row_number() OVER (PARTITION BY kind, reason ORDER BY request_id), NULL) AS detail_id,
       if(reason IS NULL, asked, NULL) AS price,
       if(reason IS NULL, stars, NULL) AS rating,
       item_type NOT IN ('Producto', 'Servicio') OR coalesce(is_ready, false) AS buyable
FROM judged LEFT JOIN supply USING (listing_id, item_type)
