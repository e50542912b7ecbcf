SELECT DISTINCT
       NULL::BIGINT AS purchase_id, NULL::BIGINT AS barter_id, loan_id, NULL::BIGINT AS admin_id,
       'NUEVO_PRESTAMO' AS event_type,
       'El comprador ID ' || buyer_id || ' solicitó en préstamo la publicación ID ' || listing_id
           || '. Fecha pactada de devolución: ' || strftime(due_at, '%Y-%m-%d %H:%M')
           AS detail,
       TIMESTAMP '2026-08-31 10:00:00' AS logged_at,
       'quadmart' AS actor
FROM loans
WHERE detail IS NOT NULL
