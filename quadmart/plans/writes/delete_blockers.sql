WITH targets AS (
    SELECT DISTINCT kind,
           CASE kind WHEN 'delete_account' THEN user_id
                     WHEN 'delete_listing' THEN listing_id
                     WHEN 'delete_loan' THEN loan_id END AS target_id
    FROM write_requests
    WHERE target_id IS NOT NULL
),
present(kind, target_id) AS (
    SELECT 'delete_account', user_id FROM accounts
    UNION SELECT 'delete_listing', listing_id FROM listings
    UNION SELECT 'delete_loan', loan_id FROM loans
),
uses(kind, target_id, child_table, child_column, child_id) AS (
    SELECT 'delete_account', seller_id, 'listings', 'seller_id', listing_id FROM listings
    UNION SELECT 'delete_account', user_id, 'sanctions', 'user_id', sanction_id FROM sanctions
    UNION SELECT 'delete_account', admin_id, 'sanctions', 'admin_id', sanction_id FROM sanctions
    UNION SELECT 'delete_account', buyer_id, 'offers', 'buyer_id', offer_id FROM offers
    UNION SELECT 'delete_account', buyer_id, 'loans', 'buyer_id', loan_id FROM loans
    UNION SELECT 'delete_account', buyer_id, 'purchases', 'buyer_id', purchase_id FROM purchases
    UNION SELECT 'delete_account', buyer_id, 'barters', 'buyer_id', barter_id FROM barters
    UNION SELECT 'delete_listing', listing_id, 'offers', 'listing_id', offer_id FROM offers
    UNION SELECT 'delete_listing', listing_id, 'loans', 'listing_id', loan_id FROM loans
    UNION SELECT 'delete_listing', listing_id, 'purchases', 'listing_id', purchase_id FROM purchases
    UNION SELECT 'delete_listing', wanted_listing_id, 'barters', 'wanted_listing_id', barter_id
          FROM barters
    UNION SELECT 'delete_listing', offered_listing_id, 'barters', 'offered_listing_id', barter_id
          FROM barters
    UNION SELECT 'delete_loan', loan_id, 'sanctions', 'loan_id', sanction_id FROM sanctions
)
SELECT kind, target_id, child_table, child_column, count(*) AS row_count
FROM targets
JOIN present USING (kind, target_id)
JOIN uses USING (kind, target_id)
GROUP BY ALL
