WITH category_links AS (
    SELECT DISTINCT product_id, strip_accents(lower(unnest(category_names))) AS category FROM products
),
subject_links AS (SELECT DISTINCT product_id, unnest(subject_ids) AS subject_id FROM products)
SELECT 'university' AS table_name, count(*) AS row_count FROM universities
UNION ALL SELECT 'subject', count(*) FROM (SELECT unnest(subjects) FROM universities)
UNION ALL SELECT 'account', count(*) FROM accounts
UNION ALL SELECT 'admin', count(*) FROM accounts WHERE is_admin
UNION ALL SELECT 'seller', count(*) FROM accounts WHERE is_seller
UNION ALL SELECT 'buyer', count(*) FROM accounts WHERE is_buyer
UNION ALL SELECT 'listing', count(*) FROM listings
UNION ALL SELECT 'product', count(*) FROM products
UNION ALL SELECT 'service', count(*) FROM services
UNION ALL SELECT 'category', count(DISTINCT category) FROM category_links
UNION ALL SELECT 'category_product', count(category) FROM category_links
UNION ALL SELECT 'subject_product', count(subject_id) FROM subject_links
UNION ALL SELECT 'offer', count(DISTINCT offer_id) FROM offers
UNION ALL SELECT 'loan', count(DISTINCT loan_id) FROM loans
UNION ALL SELECT 'purchase', count(DISTINCT purchase_id) FROM purchases
UNION ALL SELECT 'barter', count(DISTINCT barter_id) FROM barters
UNION ALL SELECT 'sanction', count(*) FROM sanctions
UNION ALL SELECT 'audit', count(*) FROM audit_log
