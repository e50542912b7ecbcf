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
)
SELECT product_id,
       (CASE WHEN scores.seller_id IS NULL THEN (SELECT mean_units * 0.0001 FROM overall)
             ELSE score END)::DECIMAL(12, 6) AS score
FROM products
LEFT JOIN listings USING (listing_id)
LEFT JOIN scores ON scores.seller_id = listings.seller_id
