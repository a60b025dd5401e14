-- Products that are not variants: master_id null or 0.
SELECT shop_id, product_id FROM product WHERE coalesce(master_id, 0) = 0
