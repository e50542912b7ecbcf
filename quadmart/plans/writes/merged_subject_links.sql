WITH asked AS (
    SELECT product_id,
           try_cast(regexp_extract(try_cast(payload AS JSON)->>'subject_id', '^-?\d+$') AS BIGINT)
               AS subject_id,
           request_id
    FROM write_requests
    SEMI JOIN products USING (product_id)
    WHERE kind = 'link_subject'
),
links AS (
    SELECT product_id, unnest(subject_ids) AS subject_id, NULL AS request_id FROM products
    UNION ALL
    SELECT * FROM asked WHERE subject_id IN (SELECT unnest(subjects).subject_id FROM universities)
)
SELECT DISTINCT ON (product_id, subject_id) *
FROM links
WHERE subject_id IS NOT NULL
ORDER BY request_id NULLS FIRST
