-- The mean is worked out in whole tenths, because DuckDB divides decimals as doubles.
WITH rated AS (
    SELECT seller_id, count(rating) AS n, sum((rating * 10)::BIGINT) AS tenths
    FROM products
    JOIN listings USING (listing_id)
    GROUP BY seller_id
)
SELECT user_id AS seller_id, rating, coalesce(n, 0) AS rated_products,
       (coalesce(sign(tenths) * ((2 * abs(tenths) + n) // (2 * n)), 0) * 0.1)::DECIMAL(3, 1)
           AS new_rating
FROM accounts
LEFT JOIN rated ON seller_id = user_id
WHERE is_seller
