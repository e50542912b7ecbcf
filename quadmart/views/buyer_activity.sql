WITH bought AS (
    SELECT buyer_id, full_name, coalesce(purchases, 0) AS purchase_count
    FROM {buyer}
    JOIN {account} ON user_id = buyer_id
    LEFT JOIN (SELECT buyer_id, count(*) AS purchases FROM {purchase} GROUP BY buyer_id) USING (buyer_id)
),
ranks AS (
    SELECT purchase_count, count(*) OVER (ORDER BY purchase_count DESC) AS buyer_rank
    FROM (SELECT DISTINCT purchase_count FROM bought)
)
SELECT buyer_id, full_name, purchase_count, coalesce(offers, 0) AS offer_count, buyer_rank
FROM bought
LEFT JOIN (SELECT buyer_id, count(*) AS offers FROM {offer} GROUP BY buyer_id) USING (buyer_id)
JOIN ranks USING (purchase_count)
