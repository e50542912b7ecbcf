SELECT listing_id, title, description, listed_at
FROM listings
WHERE status = 'Activa' AND item_type = 'Producto'
