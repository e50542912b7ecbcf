WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM write_requests
    WHERE kind IN ('link_subject', 'link_category')
),
typed AS (
    SELECT request_id, kind, product_id,
           CASE WHEN kind = 'link_subject'
                    THEN try_cast(regexp_extract(body->>'subject_id', '^-?\d+$') AS BIGINT)::VARCHAR
                WHEN length(body->>'category_name') <= 50
                    THEN strip_accents(lower(body->>'category_name'))
           END AS link
    FROM sent
),
stored AS (
    SELECT 'link_subject' AS kind, product_id, unnest(subject_ids)::VARCHAR AS link, true AS found
    FROM products
    UNION
    SELECT 'link_category', product_id, strip_accents(lower(unnest(category_names))), true
    FROM products
),
courses AS (SELECT unnest(subjects).subject_id::VARCHAR AS link FROM universities)
SELECT request_id, kind, product_id,
       CASE WHEN link IS NULL THEN 'bad_payload'
            WHEN (product_id IN (SELECT product_id FROM products)) IS NOT TRUE THEN 'unknown_product'
            WHEN kind = 'link_subject' AND (link IN (SELECT link FROM courses)) IS NOT TRUE
                THEN 'unknown_subject'
            WHEN found THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY kind, product_id, link ORDER BY request_id) > 1
                THEN 'repeated'
            ELSE 'added' END AS outcome
FROM typed
LEFT JOIN stored USING (kind, product_id, link)
