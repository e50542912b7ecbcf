WITH sold AS (
    SELECT country, seller.university_id, buyer_id, amount,
           buyer.university_id = seller.university_id AS on_campus
    FROM (SELECT DISTINCT * FROM purchases)
    JOIN listings USING (listing_id)
    JOIN accounts AS seller ON seller.user_id = seller_id
    JOIN universities ON universities.university_id = seller.university_id
    LEFT JOIN accounts AS buyer ON buyer.user_id = buyer_id
    WHERE amount IS NOT NULL
)
SELECT CASE grouping(country, university_id) WHEN 0 THEN 'university' WHEN 1 THEN 'country'
            ELSE 'total' END AS grain,
       country, university_id,
       count(*) AS purchase_count,
       sum(amount)::DECIMAL(25, 2) AS revenue,
       count(DISTINCT buyer_id) AS buyer_count,
       coalesce(sum(amount) FILTER (on_campus), 0)::DECIMAL(25, 2) AS on_campus_revenue
FROM sold
GROUP BY ROLLUP (country, university_id)
HAVING count(*) > 0
