SELECT full_name, email
FROM accounts
WHERE NOT is_seller
