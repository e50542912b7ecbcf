WITH mentions AS (
    SELECT DISTINCT product_id, spelling, strip_accents(lower(spelling)) AS folded
    FROM products, unnest(category_names) AS entries(spelling)
    WHERE spelling IS NOT NULL
)
SELECT row_number() OVER (ORDER BY folded) AS category_id,
       first(spelling ORDER BY uses DESC, spelling) AS category_name,
       count(DISTINCT product_id) AS product_count
FROM (SELECT *, count(*) OVER (PARTITION BY spelling) AS uses FROM mentions)
GROUP BY folded
