SELECT 'revenue' AS report, seller_id, full_name, sum(amount)::DECIMAL(25, 2) AS revenue
FROM (SELECT DISTINCT * FROM purchases)
JOIN listings USING (listing_id)
JOIN accounts ON user_id = seller_id
GROUP BY seller_id, full_name
HAVING revenue > 10000
UNION ALL
SELECT 'no_active_listing', user_id, full_name, NULL
FROM accounts
WHERE is_seller AND user_id NOT IN (SELECT seller_id FROM listings WHERE status = 'Activa')
