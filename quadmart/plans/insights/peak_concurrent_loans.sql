WITH lent AS (
    SELECT DISTINCT loan_id, listing_id, started_at, returned_at
    FROM loans
    WHERE returned_at IS NULL OR returned_at > started_at
),
at_each_start AS (
    SELECT this.loan_id, listing_id, this.started_at, count(*) AS n
    FROM lent AS this
    JOIN lent AS other USING (listing_id)
    WHERE other.started_at <= this.started_at
      AND (other.returned_at IS NULL OR other.returned_at > this.started_at)
    GROUP BY ALL
)
SELECT listing_id, count(*) AS loan_count, max(n) AS peak_loans,
       first(started_at ORDER BY n DESC, started_at) AS peak_at
FROM at_each_start
GROUP BY listing_id
