SELECT buyer_id, sum(amount)::DECIMAL(25, 2) AS total_spent
FROM (SELECT DISTINCT * FROM purchases)
WHERE buyer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY buyer_id
QUALIFY rank() OVER (ORDER BY sum(amount) DESC) = 1
