WITH bought AS (SELECT buyer_id, count(DISTINCT purchase_id) AS n FROM purchases GROUP BY buyer_id),
bid AS (SELECT buyer_id, count(DISTINCT offer_id) AS n FROM offers GROUP BY buyer_id)
SELECT user_id AS buyer_id, full_name,
       coalesce(bought.n, 0) AS purchase_count,
       coalesce(bid.n, 0) AS offer_count,
       dense_rank() OVER (ORDER BY coalesce(bought.n, 0) DESC) AS buyer_rank
FROM accounts
LEFT JOIN bought ON bought.buyer_id = user_id
LEFT JOIN bid ON bid.buyer_id = user_id
WHERE is_buyer
