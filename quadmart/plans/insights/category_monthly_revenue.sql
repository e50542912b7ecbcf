WITH categories AS (
    SELECT DISTINCT listing_id, strip_accents(lower(unnest(category_names))) AS category_name
    FROM products
),
months AS (
    SELECT category_name, date_trunc('month', purchased_at)::DATE AS month_start,
           count(*) AS purchase_count, sum(amount)::DECIMAL(25, 2) AS revenue
    FROM (SELECT DISTINCT * FROM purchases)
    JOIN categories USING (listing_id)
    WHERE amount IS NOT NULL AND purchased_at IS NOT NULL AND category_name IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY category_name ORDER BY month_start))::DECIMAL(25, 2)
           AS running_revenue
FROM months
