WITH history AS (
    SELECT buyer_id, list(listing_id) AS bought
    FROM purchases
    JOIN listings USING (listing_id)
    JOIN accounts ON user_id = buyer_id AND is_buyer
    WHERE purchased_at < TIMESTAMP '2026-06-01'
    GROUP BY buyer_id
)
SELECT buyer_id, list(listing_id) AS listing_ids
FROM history
JOIN listings ON seller_id <> buyer_id AND NOT list_contains(bought, listing_id)
WHERE status = 'Activa' AND listed_at < TIMESTAMP '2026-06-01'
GROUP BY buyer_id
