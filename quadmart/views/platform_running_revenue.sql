WITH paid AS (
    SELECT purchase_id, purchased_at, amount,
           unix_date(to_date(purchased_at)) * 24L + hour(purchased_at) AS hour
    FROM {purchase}
    WHERE purchased_at IS NOT NULL AND amount IS NOT NULL
),
-- At most 8,784 rows for a year of trade, however many purchases it has.
hours AS (
    SELECT hour, count(*) > 65536 AS is_crowded,
           CAST(sum(sum(amount)) OVER (ORDER BY hour) - sum(amount) AS DECIMAL(25, 2)) AS before_hour
    FROM paid
    GROUP BY hour
),
-- An hour is summed in one window, unless it is crowded: then it is split by instant and ids.
placed AS (
    SELECT /*+ BROADCAST(hours) */ *,
           if(is_crowded, purchased_at, NULL) AS instant,
           if(is_crowded, purchase_id DIV 65536, NULL) AS id_block
    FROM paid JOIN hours USING (hour)
),
starts AS (
    SELECT hour, instant, id_block,
           CAST(before_hour - sum(amount)
                    + sum(sum(amount)) OVER (PARTITION BY hour ORDER BY instant, id_block)
                AS DECIMAL(25, 2)) AS before_block
    FROM placed
    WHERE is_crowded
    GROUP BY hour, before_hour, instant, id_block
),
summed AS (
    SELECT *, sum(amount) OVER (
               PARTITION BY hour, instant, id_block ORDER BY purchased_at, purchase_id) AS so_far
    FROM placed
)
SELECT purchase_id, purchased_at, amount,
       CAST(coalesce(before_block, before_hour) + so_far AS DECIMAL(25, 2)) AS running_revenue
FROM summed LEFT JOIN starts USING (hour, instant, id_block)
WHERE purchase_id IS NOT NULL
