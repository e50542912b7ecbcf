SELECT DISTINCT
       NULL::BIGINT AS purchase_id, barter_id, NULL::BIGINT AS loan_id, NULL::BIGINT AS admin_id,
       'NUEVO_TRUEQUE' AS event_type,
       'Trueque iniciado por comprador ID ' || buyer_id || ' ofreciendo publicación '
           || offered_listing_id || ' por la publicación ' || wanted_listing_id
           AS detail,
       TIMESTAMP '2026-08-31 10:00:00' AS logged_at,
       'quadmart' AS actor
FROM barters
WHERE detail IS NOT NULL
