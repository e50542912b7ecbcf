-- Means are worked out in whole units, because DuckDB divides decimals as doubles.
WITH rated AS (
    SELECT seller_id, count(rating) AS n, sum((rating * 10)::BIGINT) AS tenths
    FROM products
    JOIN listings USING (listing_id)
    GROUP BY seller_id
),
sellers AS (
    SELECT user_id AS seller_id, completed_sales::BIGINT AS sales, rating AS old_rating,
           (coalesce(sign(tenths) * ((2 * abs(tenths) + n) // (2 * n)), 0) * 0.1)::DECIMAL(3, 1)
               AS new_rating
    FROM accounts
    LEFT JOIN rated ON seller_id = user_id
    WHERE is_seller
),
ratings AS (
    SELECT 'old' AS basis, seller_id, sales, (old_rating * 10000)::BIGINT AS units FROM sellers
    UNION ALL
    SELECT 'new', seller_id, sales, (new_rating * 10000)::BIGINT FROM sellers
),
overall AS (
    SELECT basis,
           sign(sum(units)) * ((2 * abs(sum(units)) + count(units)) // (2 * count(units))) AS mean_units
    FROM ratings
    GROUP BY basis
),
scores AS (
    SELECT basis, seller_id, sales * units + 10 * mean_units AS points,
           (sign(points) * ((2 * abs(points) + sales + 10) // (2 * (sales + 10))) * 0.0001)
               ::DECIMAL(10, 4) AS score
    FROM ratings
    JOIN overall USING (basis)
    WHERE sales >= 10 AND units IS NOT NULL
),
ranks AS (SELECT *, dense_rank() OVER (PARTITION BY basis ORDER BY score DESC) AS place FROM scores)
SELECT sellers.seller_id, new_rating, stale.score AS old_score, fresh.score AS new_score,
       stale.place AS old_rank, fresh.place AS new_rank, stale.place - fresh.place AS places_gained
FROM sellers
JOIN ranks AS fresh ON fresh.seller_id = sellers.seller_id AND fresh.basis = 'new'
LEFT JOIN ranks AS stale ON stale.seller_id = sellers.seller_id AND stale.basis = 'old'
