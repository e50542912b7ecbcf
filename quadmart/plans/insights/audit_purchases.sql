SELECT DISTINCT
       purchase_id, NULL::BIGINT AS barter_id, NULL::BIGINT AS loan_id, NULL::BIGINT AS admin_id,
       'NUEVA_COMPRA' AS event_type,
       'El comprador ID ' || buyer_id || ' realizó una compra en la publicación ID ' || listing_id
           || ' por un monto de $' || amount || ' con el método de pago: ' || payment_method
           AS detail,
       TIMESTAMP '2026-08-31 10:00:00' AS logged_at,
       'quadmart' AS actor
FROM purchases
WHERE detail IS NOT NULL
