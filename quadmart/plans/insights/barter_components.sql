WITH RECURSIVE swaps AS (
    SELECT offered_listing_id AS src, wanted_listing_id AS dst
    FROM barters
    WHERE status = 'Pendiente' AND src <> dst
),
links AS (SELECT src, dst FROM swaps UNION SELECT dst, src FROM swaps),
reach(listing_id, other_id) AS (
    SELECT src, src FROM links
    UNION
    SELECT listing_id, dst FROM reach JOIN links ON src = other_id
)
SELECT listing_id, min(other_id) AS component_id, count(*) AS component_size
FROM reach
GROUP BY listing_id
