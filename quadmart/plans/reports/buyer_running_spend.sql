SELECT purchase_id, buyer_id, purchased_at, amount,
       (sum(amount) OVER (PARTITION BY buyer_id ORDER BY purchased_at))::DECIMAL(25, 2)
           AS running_spend
FROM (SELECT DISTINCT * FROM purchases)
WHERE buyer_id IS NOT NULL AND purchased_at IS NOT NULL AND amount IS NOT NULL
