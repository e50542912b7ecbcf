WITH courses AS (SELECT unnest(subjects, recursive := true) FROM universities)
SELECT seller_id, full_name, title, subject_name
FROM courses
JOIN products ON list_contains(subject_ids, subject_id)
JOIN listings USING (listing_id)
JOIN accounts ON user_id = seller_id AND is_seller
WHERE subject_id = 1
