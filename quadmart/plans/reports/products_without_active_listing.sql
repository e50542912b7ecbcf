SELECT product_id, title
FROM products
JOIN listings USING (listing_id)
WHERE status <> 'Activa'
