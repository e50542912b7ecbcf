SELECT purchase_id, buyer_id, count(*) AS sanction_count,
       first(sanction_id ORDER BY started_at, sanction_id) AS first_sanction_id
FROM (SELECT DISTINCT * FROM purchases)
JOIN sanctions ON user_id = buyer_id
WHERE started_at <= purchased_at AND (ended_at IS NULL OR purchased_at <= ended_at)
GROUP BY purchase_id, buyer_id
