SELECT DISTINCT product_id, price, 'Libros y Textos' AS category_name
FROM products, unnest(category_names) AS entries(entry)
WHERE price BETWEEN 20000 AND 80000
  AND strip_accents(lower(entry)) = 'libros y textos'
