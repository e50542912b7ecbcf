SELECT user_id AS seller_id, completed_sales AS old_sales,
       count(DISTINCT purchase_id) AS new_sales,
       if(new_sales >= 2 ** 31, 'too_large', NULL) AS reason
FROM accounts
LEFT JOIN listings ON listings.seller_id = user_id
LEFT JOIN purchases USING (listing_id)
WHERE is_seller
GROUP BY user_id, completed_sales
HAVING new_sales IS DISTINCT FROM old_sales
