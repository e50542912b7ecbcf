WITH parents(parent, id) AS (
    SELECT 'university', university_id FROM universities
    UNION ALL SELECT 'subject', unnest(subjects).subject_id FROM universities
    UNION ALL SELECT 'account', user_id FROM accounts
    UNION ALL SELECT 'admin', user_id FROM accounts WHERE is_admin
    UNION ALL SELECT 'seller', user_id FROM accounts WHERE is_seller
    UNION ALL SELECT 'buyer', user_id FROM accounts WHERE is_buyer
    UNION ALL SELECT 'listing', listing_id FROM listings
    UNION ALL SELECT 'purchase', purchase_id FROM purchases
    UNION ALL SELECT 'loan', loan_id FROM loans
    UNION ALL SELECT 'barter', barter_id FROM barters
),
pointers(table_name, row_id, column_name, id, parent) AS (
    SELECT 'accounts', user_id, 'university_id', university_id, 'university' FROM accounts
    UNION SELECT 'listings', listing_id, 'seller_id', seller_id, 'seller' FROM listings
    UNION SELECT 'listings', listing_id, 'moderator_id', moderator_id, 'admin' FROM listings
    UNION SELECT 'products', product_id, 'listing_id', listing_id, 'listing' FROM products
    UNION SELECT 'products', product_id, 'subject_ids', unnest(subject_ids), 'subject' FROM products
    UNION SELECT 'services', service_id, 'listing_id', listing_id, 'listing' FROM services
    UNION SELECT 'offers', offer_id, 'buyer_id', buyer_id, 'buyer' FROM offers
    UNION SELECT 'offers', offer_id, 'listing_id', listing_id, 'listing' FROM offers
    UNION SELECT 'loans', loan_id, 'buyer_id', buyer_id, 'buyer' FROM loans
    UNION SELECT 'loans', loan_id, 'listing_id', listing_id, 'listing' FROM loans
    UNION SELECT 'purchases', purchase_id, 'buyer_id', buyer_id, 'buyer' FROM purchases
    UNION SELECT 'purchases', purchase_id, 'listing_id', listing_id, 'listing' FROM purchases
    UNION SELECT 'barters', barter_id, 'buyer_id', buyer_id, 'buyer' FROM barters
    UNION SELECT 'barters', barter_id, 'wanted_listing_id', wanted_listing_id, 'listing' FROM barters
    UNION SELECT 'barters', barter_id, 'offered_listing_id', offered_listing_id, 'listing' FROM barters
    UNION SELECT 'sanctions', sanction_id, 'user_id', user_id, 'account' FROM sanctions
    UNION SELECT 'sanctions', sanction_id, 'loan_id', loan_id, 'loan' FROM sanctions
    UNION SELECT 'sanctions', sanction_id, 'admin_id', admin_id, 'admin' FROM sanctions
    UNION SELECT 'audit_log', audit_id, 'purchase_id', purchase_id, 'purchase' FROM audit_log
    UNION SELECT 'audit_log', audit_id, 'barter_id', barter_id, 'barter' FROM audit_log
    UNION SELECT 'audit_log', audit_id, 'loan_id', loan_id, 'loan' FROM audit_log
    UNION SELECT 'audit_log', audit_id, 'admin_id', admin_id, 'admin' FROM audit_log
)
SELECT table_name, row_id, column_name, id AS missing_id
FROM pointers
ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
