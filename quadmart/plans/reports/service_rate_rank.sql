SELECT service_id, title, modality, hourly_rate,
       rank() OVER (PARTITION BY modality ORDER BY hourly_rate DESC) AS price_rank
FROM services
JOIN listings USING (listing_id)
