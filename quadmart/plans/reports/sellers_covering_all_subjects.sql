WITH courses AS (SELECT unnest(subjects, recursive := true) FROM universities),
links AS (SELECT listing_id, unnest(subject_ids) AS subject_id FROM products)
SELECT seller_id
FROM links
JOIN courses USING (subject_id)
JOIN listings USING (listing_id)
GROUP BY seller_id
HAVING count(DISTINCT subject_id) = (SELECT count(DISTINCT subject_id) FROM courses)
