SELECT payment_method, sum(amount)::DECIMAL(25, 2) AS volume, count(*) AS purchase_count
FROM (SELECT DISTINCT * FROM purchases)
WHERE purchased_at >= TIMESTAMP '2026-08-31 10:00:00' - INTERVAL 6 MONTH
GROUP BY payment_method
