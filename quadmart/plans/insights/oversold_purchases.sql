WITH stocked AS (
    SELECT listing_id, sum(greatest(stock, 0))::BIGINT AS stock_total
    FROM products
    JOIN listings USING (listing_id)
    WHERE item_type = 'Producto'
    GROUP BY listing_id
)
SELECT purchase_id, listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY purchased_at NULLS LAST, purchase_id)
           AS unit_number,
       stock_total
FROM (SELECT DISTINCT * FROM purchases)
JOIN stocked USING (listing_id)
QUALIFY unit_number > stock_total
