WITH courses AS (SELECT unnest(subjects, recursive := true) FROM universities),
links AS (SELECT DISTINCT product_id, listing_id, unnest(subject_ids) AS subject_id FROM products)
SELECT subject_name, accounts.user_id AS admin_id, support_area
FROM courses
LEFT JOIN links USING (subject_id)
LEFT JOIN listings USING (listing_id)
LEFT JOIN accounts ON accounts.user_id = moderator_id AND is_admin
