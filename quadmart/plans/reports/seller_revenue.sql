SELECT seller_id, full_name, sum(amount)::DECIMAL(25, 2) AS revenue
FROM (SELECT DISTINCT * FROM purchases)
JOIN listings USING (listing_id)
JOIN accounts ON user_id = seller_id
GROUP BY seller_id, full_name
HAVING revenue > 50000
