SELECT DISTINCT user_id, full_name, product_id, title
FROM purchases
JOIN listings USING (listing_id)
JOIN products USING (listing_id)
JOIN accounts ON user_id = seller_id
WHERE buyer_id = seller_id AND is_buyer AND is_seller
