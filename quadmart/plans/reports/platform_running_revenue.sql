SELECT purchase_id, purchased_at, amount,
       (sum(amount) OVER (ORDER BY purchased_at, purchase_id))::DECIMAL(25, 2) AS running_revenue
FROM (SELECT DISTINCT * FROM purchases)
WHERE purchased_at IS NOT NULL AND amount IS NOT NULL
