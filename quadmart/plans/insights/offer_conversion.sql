SELECT DISTINCT ON (offer_id)
       offer_id, purchase_id,
       date_diff('second', offered_at, purchased_at) AS wait_seconds,
       (purchases.amount - offers.amount)::DECIMAL(16, 2) AS amount_gap
FROM offers
LEFT JOIN purchases
    ON purchases.buyer_id = offers.buyer_id
    AND purchases.listing_id = offers.listing_id
    AND purchased_at >= offered_at
WHERE status = 'Aceptada'
ORDER BY offer_id, purchased_at, purchase_id
