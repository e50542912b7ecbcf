WITH checked_universities AS (
    SELECT *, CASE
        WHEN length(university_name) > 50 OR length(country) > 50 OR length(email_domain) > 50
            THEN 'too_long'
        WHEN email_domain NOT LIKE '%@%.%' THEN 'failed_check'
    END AS fault
    FROM universities
),
judged_universities AS (
    SELECT *, coalesce(fault, if(row_number() OVER same > 1, 'duplicate', NULL)) AS reason
    FROM checked_universities
    WINDOW same AS (PARTITION BY fault, strip_accents(lower(email_domain)) ORDER BY university_id)
),
university_ids AS (SELECT university_id FROM judged_universities WHERE reason IS NULL),
checked_accounts AS (
    SELECT *, CASE
        WHEN is_admin AND (permission_level IS NULL OR assigned_at IS NULL
            OR support_area IS NULL) OR is_seller AND (rating IS NULL
            OR completed_sales IS NULL) THEN 'missing_value'
        WHEN length(full_name) > 50 OR length(email) > 50 OR length(password_hash) > 255
            OR length(permission_level) > 20 OR length(support_area) > 50
            OR length(search_preferences) > 255 THEN 'too_long'
        WHEN NOT contains(email, '@') OR rating NOT BETWEEN 0 AND 10 OR completed_sales < 0
            OR permission_level NOT IN ('SuperAdmin', 'Moderador', 'Soporte') THEN 'failed_check'
        WHEN university_id IS NOT NULL AND university_id NOT IN (FROM university_ids)
            THEN 'no_parent'
    END AS fault
    FROM accounts
),
judged_accounts AS (
    SELECT *, coalesce(fault, if(row_number() OVER same > 1, 'duplicate', NULL)) AS reason
    FROM checked_accounts
    WINDOW same AS (PARTITION BY fault, strip_accents(lower(email)) ORDER BY user_id)
),
account_ids AS (SELECT user_id FROM judged_accounts WHERE reason IS NULL),
admin_ids AS (SELECT user_id FROM judged_accounts WHERE reason IS NULL AND is_admin),
seller_ids AS (SELECT user_id FROM judged_accounts WHERE reason IS NULL AND is_seller),
buyer_ids AS (SELECT user_id FROM judged_accounts WHERE reason IS NULL AND is_buyer),
judged_listings AS (
    SELECT *, CASE
        WHEN length(item_type) > 20 OR length(title) > 150 OR length(status) > 20 THEN 'too_long'
        WHEN item_type NOT IN ('Producto', 'Servicio')
            OR status NOT IN ('Activa', 'Pausada', 'Bloqueada', 'Finalizada') THEN 'failed_check'
        WHEN seller_id IS NOT NULL AND seller_id NOT IN (FROM seller_ids)
            OR moderator_id IS NOT NULL AND moderator_id NOT IN (FROM admin_ids) THEN 'no_parent'
    END AS reason
    FROM listings
),
listing_ids AS (SELECT listing_id FROM judged_listings WHERE reason IS NULL),
judged_products AS (
    SELECT *, CASE
        WHEN length(item_condition) > 10 THEN 'too_long'
        WHEN price <= 0 OR rating NOT BETWEEN 0 AND 10 OR stock < 0
            OR item_condition NOT IN ('NUEVO', 'USADO') THEN 'failed_check'
        WHEN listing_id IS NOT NULL AND listing_id NOT IN (FROM listing_ids) THEN 'no_parent'
    END AS reason
    FROM products
),
judged_services AS (
    SELECT *, CASE
        WHEN length(modality) > 20 OR length(availability) > 255 THEN 'too_long'
        WHEN hourly_rate <= 0 OR rating NOT BETWEEN 0 AND 10
            OR modality NOT IN ('Presencial', 'Virtual') THEN 'failed_check'
        WHEN listing_id IS NOT NULL AND listing_id NOT IN (FROM listing_ids) THEN 'no_parent'
    END AS reason
    FROM services
),
judged_offers AS (
    SELECT *, CASE
        WHEN buyer_id IS NULL OR listing_id IS NULL OR amount IS NULL OR offered_at IS NULL
            OR status IS NULL THEN 'missing_value'
        WHEN length(status) > 15 THEN 'too_long'
        WHEN amount <= 0 OR status NOT IN ('Pendiente', 'Aceptada', 'Rechazada')
            THEN 'failed_check'
        WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (FROM buyer_ids)
            OR listing_id IS NOT NULL AND listing_id NOT IN (FROM listing_ids) THEN 'no_parent'
    END AS reason
    FROM offers
),
judged_loans AS (
    SELECT *, CASE
        WHEN buyer_id IS NULL OR listing_id IS NULL OR requested_at IS NULL OR due_at IS NULL
            OR status IS NULL THEN 'missing_value'
        WHEN length(status) > 15 THEN 'too_long'
        WHEN started_at <= requested_at OR due_at < started_at OR returned_at < started_at
            OR status NOT IN ('Solicitado', 'Activo', 'Devuelto', 'Demorado') THEN 'failed_check'
        WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (FROM buyer_ids)
            OR listing_id IS NOT NULL AND listing_id NOT IN (FROM listing_ids) THEN 'no_parent'
    END AS reason
    FROM loans
),
loan_ids AS (SELECT loan_id FROM judged_loans WHERE reason IS NULL),
judged_purchases AS (
    SELECT *, CASE
        WHEN buyer_id IS NULL OR listing_id IS NULL OR amount IS NULL OR purchased_at IS NULL
            OR payment_method IS NULL THEN 'missing_value'
        WHEN length(payment_method) > 50 THEN 'too_long'
        WHEN amount <= 0 THEN 'failed_check'
        WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (FROM buyer_ids)
            OR listing_id IS NOT NULL AND listing_id NOT IN (FROM listing_ids) THEN 'no_parent'
    END AS reason
    FROM purchases
),
purchase_ids AS (SELECT purchase_id FROM judged_purchases WHERE reason IS NULL),
judged_barters AS (
    SELECT *, CASE
        WHEN buyer_id IS NULL OR wanted_listing_id IS NULL OR offered_listing_id IS NULL
            OR proposed_at IS NULL OR status IS NULL THEN 'missing_value'
        WHEN length(status) > 15 THEN 'too_long'
        WHEN wanted_listing_id = offered_listing_id
            OR status NOT IN ('Pendiente', 'Aceptado', 'Rechazado') THEN 'failed_check'
        WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (FROM buyer_ids)
            OR wanted_listing_id IS NOT NULL AND wanted_listing_id NOT IN (FROM listing_ids)
            OR offered_listing_id IS NOT NULL AND offered_listing_id NOT IN (FROM listing_ids)
            THEN 'no_parent'
    END AS reason
    FROM barters
),
barter_ids AS (SELECT barter_id FROM judged_barters WHERE reason IS NULL),
judged_sanctions AS (
    SELECT *, CASE
        WHEN length(motive) > 255 OR length(status) > 20 THEN 'too_long'
        WHEN fine < 0 OR ended_at < started_at
            OR status NOT IN ('Vigente', 'Pagada', 'Expirada') THEN 'failed_check'
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM account_ids)
            OR loan_id IS NOT NULL AND loan_id NOT IN (FROM loan_ids)
            OR admin_id IS NOT NULL AND admin_id NOT IN (FROM admin_ids) THEN 'no_parent'
    END AS reason
    FROM sanctions
),
judged_audit_log AS (
    SELECT *, CASE
        WHEN length(event_type) > 50 OR length(actor) > 100 THEN 'too_long'
        WHEN purchase_id IS NOT NULL AND purchase_id NOT IN (FROM purchase_ids)
            OR barter_id IS NOT NULL AND barter_id NOT IN (FROM barter_ids)
            OR loan_id IS NOT NULL AND loan_id NOT IN (FROM loan_ids)
            OR admin_id IS NOT NULL AND admin_id NOT IN (FROM admin_ids) THEN 'no_parent'
    END AS reason
    FROM audit_log
),
verdicts(table_name, row_id, reason) AS (
    SELECT 'universities', university_id, reason FROM judged_universities
    UNION SELECT 'accounts', user_id, reason FROM judged_accounts
    UNION SELECT 'listings', listing_id, reason FROM judged_listings
    UNION SELECT 'products', product_id, reason FROM judged_products
    UNION SELECT 'services', service_id, reason FROM judged_services
    UNION SELECT 'offers', offer_id, reason FROM judged_offers
    UNION SELECT 'loans', loan_id, reason FROM judged_loans
    UNION SELECT 'purchases', purchase_id, reason FROM judged_purchases
    UNION SELECT 'barters', barter_id, reason FROM judged_barters
    UNION SELECT 'sanctions', sanction_id, reason FROM judged_sanctions
    UNION SELECT 'audit_log', audit_id, reason FROM judged_audit_log
)
SELECT *
FROM verdicts
WHERE reason IS NOT NULL
