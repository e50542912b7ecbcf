SELECT title, modality, seller.rating AS seller_rating, moderator.support_area
FROM services
JOIN listings USING (listing_id)
JOIN accounts AS seller ON seller.user_id = seller_id AND seller.is_seller
JOIN accounts AS moderator ON moderator.user_id = moderator_id AND moderator.is_admin
