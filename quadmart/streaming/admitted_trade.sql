WITH gated AS (
-- include stream_purchase_gate
),
events AS (
-- include trade_events
),
others AS (
    SELECT 'offers' AS table_name, offer_id AS row_id, buyer_id, listing_id, listing_id AS second_id,
           amount > 0 AND offered_at IS NOT NULL
               AND status IN ('Pendiente', 'Aceptada', 'Rechazada') AS is_valid
    FROM offers
    UNION
    SELECT 'loans', loan_id, buyer_id, listing_id, listing_id,
           requested_at IS NOT NULL AND due_at IS NOT NULL
               AND (started_at > requested_at AND due_at >= started_at
                    AND returned_at >= started_at) IS NOT FALSE
               AND status IN ('Solicitado', 'Activo', 'Devuelto', 'Demorado')
    FROM loans
    UNION
    SELECT 'barters', barter_id, buyer_id, wanted_listing_id, offered_listing_id,
           wanted_listing_id <> offered_listing_id AND proposed_at IS NOT NULL
               AND status IN ('Pendiente', 'Aceptado', 'Rechazado')
    FROM barters
),
takings AS (
    SELECT purchase_id, sum(amount) OVER (PARTITION BY seller_id)::DECIMAL(25, 2) AS revenue
    FROM gated JOIN listings USING (listing_id) JOIN accounts ON user_id = seller_id
    WHERE reason IS NULL
    QUALIFY revenue > 50000
),
decided AS (
    SELECT 'purchases' AS table_name, purchase_id AS row_id, reason, revenue
    FROM gated LEFT JOIN takings USING (purchase_id)
    UNION ALL
    SELECT table_name, row_id,
           CASE WHEN (buyer_id IN (SELECT user_id FROM accounts WHERE is_buyer)) IS NOT TRUE
                    THEN 'unknown_buyer'
                WHEN (listing_id IN (SELECT listing_id FROM listings)
                      AND second_id IN (SELECT listing_id FROM listings)) IS NOT TRUE
                    THEN 'unknown_listing'
                WHEN is_valid IS NOT TRUE THEN 'invalid_row'
           END, NULL
    FROM others
)
SELECT table_name, row_id, reason, if(reason IS NULL, detail, NULL) AS detail, revenue
FROM decided
LEFT JOIN events ON source_id = row_id AND event_type = CASE table_name
    WHEN 'purchases' THEN 'NUEVA_COMPRA'
    WHEN 'loans' THEN 'NUEVO_PRESTAMO'
    WHEN 'barters' THEN 'NUEVO_TRUEQUE' END
