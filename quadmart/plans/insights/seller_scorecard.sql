WITH trade(kind, id, listing_id, buyer_id, amount) AS (
    SELECT 'purchase', purchase_id, listing_id, buyer_id, amount FROM purchases
    UNION SELECT 'offer', offer_id, listing_id, NULL, NULL FROM offers
    UNION SELECT 'loan', loan_id, listing_id, NULL, NULL FROM loans
    UNION SELECT 'barter', barter_id, wanted_listing_id, NULL, NULL FROM barters
)
SELECT user_id AS seller_id,
       count(DISTINCT listing_id) AS listing_count,
       count(DISTINCT listing_id) FILTER (status = 'Activa') AS active_count,
       count(*) FILTER (kind = 'purchase') AS purchase_count,
       count(*) FILTER (kind = 'offer') AS offer_count,
       count(*) FILTER (kind = 'loan') AS loan_count,
       count(*) FILTER (kind = 'barter') AS barter_count,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS revenue,
       count(DISTINCT buyer_id) AS buyer_count,
       completed_sales - purchase_count AS counter_drift
FROM accounts
LEFT JOIN listings ON seller_id = user_id
LEFT JOIN trade USING (listing_id)
WHERE is_seller
GROUP BY user_id, completed_sales
