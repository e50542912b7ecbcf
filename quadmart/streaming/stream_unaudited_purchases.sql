SELECT DISTINCT purchase_id, listing_id, purchased_at
FROM purchases
WHERE purchased_at IS NOT NULL
  AND NOT EXISTS (
      SELECT 1
      FROM audit_log
      WHERE audit_log.purchase_id = purchases.purchase_id
        AND logged_at BETWEEN purchased_at AND purchased_at + INTERVAL 1 HOUR
  )
