SELECT product_id
FROM products
WHERE list_contains(subject_ids, 5)
