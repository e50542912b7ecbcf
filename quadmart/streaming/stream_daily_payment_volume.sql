SELECT purchased_at::DATE AS purchase_date, payment_method, count(*) AS purchase_count,
       sum(amount)::DECIMAL(25, 2) AS volume
FROM (SELECT DISTINCT * FROM purchases)
WHERE purchased_at IS NOT NULL
GROUP BY ALL
