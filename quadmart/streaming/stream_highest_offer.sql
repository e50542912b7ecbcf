SELECT DISTINCT ON (listing_id) listing_id, offer_id, buyer_id, amount AS max_offer, offered_at
FROM offers
WHERE listing_id IS NOT NULL AND amount IS NOT NULL
ORDER BY listing_id, amount DESC, offered_at NULLS LAST, offer_id
