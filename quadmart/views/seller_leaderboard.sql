WITH prior AS (
    SELECT CAST(try_divide(CAST(sum(CAST(rating AS DECIMAL(8, 1))) AS DECIMAL(22, 4)),
                           CAST(count(rating) AS DECIMAL(15, 0))) AS DECIMAL(10, 4)) AS mean
    FROM {seller}
),
scored AS (
    SELECT seller_id, rating, completed_sales, seller_id DIV 65536 AS id_block,
           CAST(if(weight > 0,
                   CAST(completed_sales * rating + {prior_sales} * (SELECT mean FROM prior)
                        AS DECIMAL(22, 4)) / weight,
                   0) AS DECIMAL(10, 4)) AS score
    FROM (SELECT *, CAST(completed_sales + {prior_sales}L AS DECIMAL(15, 0)) AS weight FROM {seller})
    WHERE completed_sales >= {min_sales} AND rating IS NOT NULL
),
-- The joins below imply this filter. Stated here, it lets both uses of blocks share one count.
blocks AS (
    SELECT score, id_block, count(*) AS sellers
    FROM scored
    WHERE score IS NOT NULL
    GROUP BY score, id_block
),
scores AS (
    SELECT score,
           count(*) OVER best_first AS reliability_rank,
           (sum(sellers) OVER best_first) - sellers AS better,
           score - lag(score) OVER best_first AS step
    FROM (SELECT score, sum(sellers) AS sellers FROM blocks GROUP BY score)
    WINDOW best_first AS (ORDER BY score DESC)
),
starts AS (
    SELECT *, sum(sellers) OVER (PARTITION BY score ORDER BY id_block) - sellers AS tied_before
    FROM blocks JOIN scores USING (score)
),
placed AS (
    SELECT *, tied_before + row_number() OVER (PARTITION BY score, id_block ORDER BY seller_id) AS place
    FROM scored JOIN starts USING (score, id_block)
)
SELECT seller_id, rating, completed_sales,
       CAST(score AS DECIMAL(10, 2)) AS reliability,
       reliability_rank,
       better + place AS row_position,
       CAST(if(place = 1, coalesce(step, 0), 0) AS DECIMAL(10, 2)) AS gap
FROM placed
ORDER BY row_position
