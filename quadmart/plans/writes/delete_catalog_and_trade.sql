WITH sent AS (
    SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM followup_requests
    WHERE kind IN ('delete_product', 'delete_category', 'delete_subject', 'delete_purchase',
                   'delete_barter')
),
asked AS (
    SELECT request_id, kind,
           CASE kind
               WHEN 'delete_product' THEN product_id::VARCHAR
               WHEN 'delete_purchase' THEN purchase_id::VARCHAR
               WHEN 'delete_barter' THEN barter_id::VARCHAR
               WHEN 'delete_subject' THEN if(json_type(body, 'subject_id') = 'VARCHAR',
                   try_cast(regexp_extract(body->>'subject_id', '^-?\d+$') AS BIGINT)::VARCHAR, NULL)
               ELSE if(json_type(body, 'category_name') = 'VARCHAR'
                           AND length(body->>'category_name') <= 50,
                       strip_accents(lower(body->>'category_name')), NULL)
           END AS target
    FROM sent
),
links AS (
    SELECT * FROM (
        SELECT product_id, 'delete_category' AS kind,
               strip_accents(lower(unnest(category_names))) AS target
        FROM products
        UNION
        SELECT product_id, 'delete_subject', unnest(subject_ids)::VARCHAR FROM products
    ) WHERE target IS NOT NULL
),
existing AS (
    SELECT kind, target FROM links WHERE kind = 'delete_category'
    UNION SELECT 'delete_subject', unnest(subjects).subject_id::VARCHAR FROM universities
    UNION SELECT 'delete_product', product_id::VARCHAR FROM products
    UNION SELECT 'delete_purchase', purchase_id::VARCHAR FROM purchases
    UNION SELECT 'delete_barter', barter_id::VARCHAR FROM barters
),
effects AS (
    SELECT kind, target, sum(link)::BIGINT AS links, sum(1 - link)::BIGINT AS events
    FROM (
        SELECT kind, target, 1 AS link FROM links
        UNION ALL SELECT 'delete_product', product_id::VARCHAR, 1 FROM links
        UNION ALL SELECT 'delete_purchase', purchase_id::VARCHAR, 0 FROM audit_log
        UNION ALL SELECT 'delete_barter', barter_id::VARCHAR, 0 FROM audit_log
    )
    GROUP BY ALL
)
SELECT request_id, kind,
       CASE WHEN target IS NULL AND kind IN ('delete_category', 'delete_subject') THEN 'bad_payload'
            WHEN existing.kind IS NULL THEN 'unknown'
            WHEN request_id > min(request_id) OVER (PARTITION BY kind, target) THEN 'repeated'
            ELSE 'deleted'
       END AS outcome,
       if(outcome = 'deleted', coalesce(links, 0), 0) AS links_removed,
       if(outcome = 'deleted', coalesce(events, 0), 0) AS events_cleared
FROM asked LEFT JOIN existing USING (kind, target) LEFT JOIN effects USING (kind, target)
