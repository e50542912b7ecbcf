SELECT buyer_id, full_name, count(DISTINCT loan_id) AS loan_count
FROM loans
JOIN accounts ON user_id = buyer_id
GROUP BY buyer_id, full_name
HAVING loan_count > 2
