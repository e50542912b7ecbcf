SELECT product_id,
       EXISTS (
           SELECT 1
           FROM purchases
           WHERE purchases.listing_id = products.listing_id
             AND purchased_at >= TIMESTAMP '2026-06-01'
             AND purchased_at < TIMESTAMP '2026-06-01' + INTERVAL 90 DAY
       ) AS sold
FROM products
JOIN listings USING (listing_id)
WHERE listed_at < TIMESTAMP '2026-06-01'
