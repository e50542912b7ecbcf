SELECT *,
       '(' || array_to_string(
           list_transform([listing_id, seller_id, moderator_id],
                          lambda id: coalesce(id::VARCHAR, 'NULL'))
           || list_transform([item_type, title, description, listed_at::VARCHAR, status],
                             lambda value: coalesce('''' || replace(value, '''', '''''') || '''', 'NULL')),
           ', ') || ')' AS tuple_text
FROM listings
