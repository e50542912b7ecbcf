SELECT university_name, count(user_id) AS user_count
FROM universities
LEFT JOIN accounts USING (university_id)
GROUP BY university_id, university_name
