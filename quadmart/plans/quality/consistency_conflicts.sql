WITH details AS (
    SELECT listing_id, 'Producto' AS kind FROM products
    UNION ALL
    SELECT listing_id, 'Servicio' FROM services
),
adverts AS (
    SELECT listing_id, seller_id,
           count(*) FILTER (kind = item_type) AS own, count(*) FILTER (kind <> item_type) AS other
    FROM listings LEFT JOIN details USING (listing_id)
    WHERE item_type IN ('Producto', 'Servicio')
    GROUP BY ALL
)
SELECT 'missing_detail' AS conflict, listing_id AS row_id, 'listings' AS table_name,
       seller_id AS user_id
FROM adverts WHERE own = 0
UNION SELECT 'several_details', listing_id, 'listings', seller_id FROM adverts WHERE own > 1
UNION SELECT 'wrong_detail', listing_id, 'listings', seller_id FROM adverts WHERE other > 0
UNION SELECT 'unsanctioned_delay', loan_id, 'loans', buyer_id
      FROM loans ANTI JOIN sanctions USING (loan_id) WHERE status = 'Demorado'
UNION SELECT 'missing_return', loan_id, 'loans', buyer_id
      FROM loans WHERE status = 'Devuelto' AND returned_at IS NULL
UNION SELECT 'unclosed_return', loan_id, 'loans', buyer_id
      FROM loans WHERE status IN ('Solicitado', 'Activo') AND returned_at IS NOT NULL
UNION SELECT 'wrong_borrower', sanction_id, 'sanctions', user_id
      FROM sanctions JOIN loans USING (loan_id) WHERE user_id <> buyer_id
UNION SELECT 'early_sanction', sanction_id, 'sanctions', user_id
      FROM sanctions JOIN loans USING (loan_id) WHERE sanctions.started_at <= due_at
