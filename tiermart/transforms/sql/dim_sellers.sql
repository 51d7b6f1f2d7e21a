SELECT seller_id, seller_city, seller_state FROM valid_sellers
