-- View counts where recorded.
SELECT shop_id, product_id, viewed AS popularity FROM product WHERE viewed IS NOT NULL
