SELECT listing_id, max(amount) AS max_offer
FROM offers
WHERE listing_id IS NOT NULL
GROUP BY listing_id
