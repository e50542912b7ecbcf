WITH ids(table_name, column_name, id) AS (
    SELECT 'universities', 'university_id', university_id FROM universities
    UNION ALL SELECT 'accounts', 'user_id', user_id FROM accounts
    UNION ALL SELECT 'listings', 'listing_id', listing_id FROM listings
    UNION ALL SELECT 'products', 'product_id', product_id FROM products
    UNION ALL SELECT 'services', 'service_id', service_id FROM services
    UNION ALL SELECT 'offers', 'offer_id', offer_id FROM offers
    UNION ALL SELECT 'loans', 'loan_id', loan_id FROM loans
    UNION ALL SELECT 'purchases', 'purchase_id', purchase_id FROM purchases
    UNION ALL SELECT 'barters', 'barter_id', barter_id FROM barters
    UNION ALL SELECT 'sanctions', 'sanction_id', sanction_id FROM sanctions
    UNION ALL SELECT 'audit_log', 'audit_id', audit_id FROM audit_log
),
all_keys(table_name, column_name, key_text, id, scope) AS (
    SELECT table_name, column_name, id::VARCHAR, id, NULL FROM ids
    UNION ALL
    SELECT 'accounts', 'email', strip_accents(lower(email)), user_id, NULL FROM accounts
    UNION ALL
    SELECT 'universities', 'email_domain', strip_accents(lower(email_domain)), university_id, NULL
    FROM universities
    UNION ALL
    SELECT 'products', 'category_names', strip_accents(lower(unnest(category_names))),
           product_id, product_id
    FROM products
    UNION ALL
    SELECT 'products', 'subject_ids', unnest(subject_ids)::VARCHAR, product_id, product_id
    FROM products
)
SELECT table_name, column_name, key_text, min(id) AS row_id, count(*) AS occurrences
FROM all_keys
WHERE key_text IS NOT NULL
GROUP BY table_name, column_name, key_text, scope
HAVING occurrences > 1
