SELECT DISTINCT offer_id, nullif(status, 'Pendiente') = 'Aceptada' AS accepted
FROM offers
WHERE amount > 0
  AND offered_at >= TIMESTAMP '2026-03-01'
  AND status IN ('Pendiente', 'Aceptada', 'Rechazada')
