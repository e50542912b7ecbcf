WITH links AS (
    SELECT DISTINCT offered_listing_id AS src, wanted_listing_id AS dst
    FROM barters
    WHERE status = 'Pendiente' AND src <> dst
)
SELECT a.src AS first_listing_id, b.src AS second_listing_id, NULL::BIGINT AS third_listing_id
FROM links AS a
JOIN links AS b ON b.src = a.dst AND b.dst = a.src
WHERE a.src < b.src
UNION ALL
SELECT a.src, b.src, c.src
FROM links AS a
JOIN links AS b ON b.src = a.dst
JOIN links AS c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
