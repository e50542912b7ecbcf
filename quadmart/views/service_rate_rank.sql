WITH advertised AS (
    SELECT service_id, title, modality, hourly_rate
    FROM {service} JOIN {listing} USING (listing_id)
    WHERE modality IS NOT NULL AND hourly_rate IS NOT NULL
),
rates AS (
    SELECT modality, hourly_rate, floor(hourly_rate / 1000) AS band, count(*) AS services
    FROM advertised
    GROUP BY modality, hourly_rate
),
bands AS (
    SELECT modality, band,
           sum(sum(services)) OVER (PARTITION BY modality ORDER BY band DESC) - sum(services) AS dearer
    FROM rates
    GROUP BY modality, band
),
-- Every rate has its band. An inner join would filter one use of rates, and count them twice.
ranks AS (
    SELECT modality, hourly_rate,
           dearer + 1 - services
               + sum(services) OVER (PARTITION BY modality, band ORDER BY hourly_rate DESC) AS price_rank
    FROM rates LEFT JOIN bands USING (modality, band)
)
SELECT service_id, title, modality, hourly_rate, price_rank
FROM advertised JOIN ranks USING (modality, hourly_rate)
