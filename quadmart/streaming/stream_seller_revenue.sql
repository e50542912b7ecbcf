SELECT seller_id, count(*) AS purchase_count, sum(amount)::DECIMAL(25, 2) AS revenue,
       max(purchased_at) AS last_purchased_at
FROM (SELECT DISTINCT * FROM purchases)
JOIN listings USING (listing_id)
WHERE amount IS NOT NULL
GROUP BY seller_id
