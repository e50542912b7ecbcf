WITH checked(table_name, row_id, holds) AS (
    SELECT 'universities', university_id, MAP {'email_domain': email_domain LIKE '%@%.%'}
    FROM universities
    UNION ALL
    SELECT 'subjects', subject_id, MAP {'credits': credits > 0}
    FROM (SELECT unnest(subjects, recursive := true) FROM universities)
    UNION ALL
    SELECT 'accounts', user_id, MAP {
        'email': contains(email, '@'),
        'permission_level': permission_level IN ('SuperAdmin', 'Moderador', 'Soporte'),
        'rating': rating BETWEEN 0 AND 10,
        'completed_sales': completed_sales >= 0}
    FROM accounts
    UNION ALL
    SELECT 'listings', listing_id, MAP {
        'item_type': item_type IN ('Producto', 'Servicio'),
        'status': status IN ('Activa', 'Pausada', 'Bloqueada', 'Finalizada')}
    FROM listings
    UNION ALL
    SELECT 'products', product_id, MAP {
        'price': price > 0,
        'rating': rating BETWEEN 0 AND 10,
        'item_condition': item_condition IN ('NUEVO', 'USADO'),
        'stock': stock >= 0}
    FROM products
    UNION ALL
    SELECT 'services', service_id, MAP {
        'modality': modality IN ('Presencial', 'Virtual'),
        'hourly_rate': hourly_rate > 0,
        'rating': rating BETWEEN 0 AND 10}
    FROM services
    UNION ALL
    SELECT 'offers', offer_id, MAP {
        'amount': amount > 0,
        'status': status IN ('Pendiente', 'Aceptada', 'Rechazada')}
    FROM offers
    UNION ALL
    SELECT 'loans', loan_id, MAP {
        'started_at': started_at > requested_at,
        'due_at': due_at >= started_at,
        'returned_at': returned_at >= started_at,
        'status': status IN ('Solicitado', 'Activo', 'Devuelto', 'Demorado')}
    FROM loans
    UNION ALL
    SELECT 'purchases', purchase_id, MAP {'amount': amount > 0}
    FROM purchases
    UNION ALL
    SELECT 'barters', barter_id, MAP {
        'offered_listing_id': offered_listing_id <> wanted_listing_id,
        'status': status IN ('Pendiente', 'Aceptado', 'Rechazado')}
    FROM barters
    UNION ALL
    SELECT 'sanctions', sanction_id, MAP {
        'fine': fine >= 0,
        'ended_at': ended_at >= started_at,
        'status': status IN ('Vigente', 'Pagada', 'Expirada')}
    FROM sanctions
)
SELECT DISTINCT table_name, row_id, entry.key AS column_name
FROM (SELECT table_name, row_id, unnest(map_entries(holds)) AS entry FROM checked)
WHERE NOT entry.value
