WITH described(turn, event_type, source_id, detail) AS (
    SELECT 1, 'NUEVA_COMPRA', purchase_id,
       'El comprador ID ' || buyer_id || ' realizó una compra en la publicación ID ' || listing_id
           || ' por un monto de $' || amount || ' con el método de pago: ' || payment_method
    FROM purchases ANTI JOIN audit_log USING (purchase_id)
    UNION
    SELECT 2, 'NUEVO_PRESTAMO', loan_id,
       'El comprador ID ' || buyer_id || ' solicitó en préstamo la publicación ID ' || listing_id
           || '. Fecha pactada de devolución: ' || strftime(due_at, '%Y-%m-%d %H:%M')
    FROM loans ANTI JOIN audit_log USING (loan_id)
    UNION
    SELECT 3, 'NUEVO_TRUEQUE', barter_id,
       'Trueque iniciado por comprador ID ' || buyer_id || ' ofreciendo publicación '
           || offered_listing_id || ' por la publicación ' || wanted_listing_id
    FROM barters ANTI JOIN audit_log USING (barter_id)
)
SELECT event_type, source_id,
       (SELECT coalesce(max(audit_id), 0) FROM audit_log)
           + row_number() OVER (ORDER BY turn, source_id) AS audit_id,
       detail,
       TIMESTAMP '2026-08-31 10:00:00' AS logged_at
FROM described
WHERE detail IS NOT NULL
