SELECT DISTINCT loan_id, returned_at IS NULL OR returned_at > due_at AS was_late
FROM loans
WHERE requested_at >= TIMESTAMP '2026-03-01'
  AND started_at IS NOT NULL
  AND due_at < TIMESTAMP '2026-08-31 10:00:00'
