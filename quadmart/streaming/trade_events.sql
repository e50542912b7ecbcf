WITH described(event_type, source_id, detail) AS (
    SELECT 'NUEVA_COMPRA', purchase_id,
       'El comprador ID ' || buyer_id || ' realizó una compra en la publicación ID ' || listing_id
           || ' por un monto de $' || amount || ' con el método de pago: ' || payment_method
    FROM purchases
    UNION
    SELECT 'NUEVO_PRESTAMO', loan_id,
       'El comprador ID ' || buyer_id || ' solicitó en préstamo la publicación ID ' || listing_id
           || '. Fecha pactada de devolución: ' || strftime(due_at, '%Y-%m-%d %H:%M')
    FROM loans
    UNION
    SELECT 'NUEVO_TRUEQUE', barter_id,
       'Trueque iniciado por comprador ID ' || buyer_id || ' ofreciendo publicación '
           || offered_listing_id || ' por la publicación ' || wanted_listing_id
    FROM barters
)
SELECT *
FROM described
WHERE detail IS NOT NULL
