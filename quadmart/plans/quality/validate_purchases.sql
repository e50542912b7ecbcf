WITH supply AS (
    SELECT listing_id,
           CASE WHEN item_type = 'Producto' AND goods.n > 1 THEN 'ambiguous_detail'
                WHEN item_type = 'Servicio' AND hours.n > 1 THEN 'ambiguous_detail'
                WHEN item_type = 'Producto' AND coalesce(stock, 0) <= 0 THEN 'out_of_stock'
                WHEN item_type = 'Servicio' AND replace(coalesce(availability, ''), ' ', '') = ''
                    THEN 'no_availability' END AS shortfall
    FROM listings
    LEFT JOIN (SELECT listing_id, count(*) AS n, max(stock) AS stock
               FROM products GROUP BY listing_id) AS goods USING (listing_id)
    LEFT JOIN (SELECT listing_id, count(*) AS n, max(availability) AS availability
               FROM services GROUP BY listing_id) AS hours USING (listing_id)
)
SELECT DISTINCT purchase_id, buyer_id, purchases.listing_id,
       CASE WHEN user_id IS NULL THEN 'unknown_buyer'
            WHEN supply.listing_id IS NULL THEN 'unknown_listing'
            ELSE shortfall END AS reason
FROM purchases
LEFT JOIN accounts ON user_id = buyer_id AND is_buyer
LEFT JOIN supply ON supply.listing_id = purchases.listing_id
