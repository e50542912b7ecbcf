SELECT full_name
FROM accounts
WHERE is_seller AND user_id NOT IN (SELECT seller_id FROM listings WHERE status = 'Activa')
