SELECT product_id, item_condition, price,
       rank() OVER (PARTITION BY item_condition ORDER BY price DESC) AS price_rank
FROM products
