-- Top-level products per shop.
SELECT shop_id, count(*) AS products FROM product WHERE coalesce(master_id, 0) = 0 GROUP BY shop_id
