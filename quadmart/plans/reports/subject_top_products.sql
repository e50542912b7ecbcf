-- Scores are worked out in whole units of 0.0001, because DuckDB divides decimals as doubles.
WITH sellers AS (
    SELECT user_id AS seller_id, rating, completed_sales,
           coalesce(completed_sales, 0)::BIGINT + 10 AS weight,
           (rating * 10000)::BIGINT AS units
    FROM accounts
    WHERE is_seller
),
overall AS (
    SELECT sign(sum(units)) * ((2 * abs(sum(units)) + count(units)) // (2 * count(units))) AS mean_units
    FROM sellers
),
scores AS (
    SELECT sellers.*, (weight - 10) * units + 10 * mean_units AS points,
           (CASE WHEN weight > 0 THEN sign(points) * ((2 * abs(points) + weight) // (2 * weight))
                 ELSE 0 END * 0.0001)::DECIMAL(10, 4) AS score
    FROM sellers, overall
),
courses AS (SELECT unnest(subjects, recursive := true) FROM universities),
links AS (
    SELECT DISTINCT product_id, listing_id, price, unnest(subject_ids) AS subject_id
    FROM products
    WHERE stock > 0
)
SELECT subject_id,
       (row_number() OVER (PARTITION BY subject_id ORDER BY score DESC, price, product_id))::INTEGER
           AS place,
       product_id, seller_id, score, price
FROM links
JOIN listings USING (listing_id)
JOIN scores USING (seller_id)
WHERE status = 'Activa' AND score IS NOT NULL AND subject_id IN (SELECT subject_id FROM courses)
QUALIFY place <= 5
