WITH RECURSIVE pays AS (
    SELECT buyer_id AS src, seller_id AS dst
    FROM purchases
    JOIN listings USING (listing_id)
    WHERE buyer_id <> seller_id
    GROUP BY ALL
    HAVING count(DISTINCT purchase_id) >= 3
),
reach(user_id, other_id) AS (
    SELECT src, dst FROM pays
    UNION
    SELECT user_id, dst FROM reach JOIN pays ON src = other_id
)
SELECT user_id, min(other_id) AS ring_id, count(*) AS ring_size
FROM (SELECT user_id, other_id FROM reach INTERSECT SELECT other_id, user_id FROM reach)
GROUP BY user_id
