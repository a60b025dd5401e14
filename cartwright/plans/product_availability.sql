-- visible: status = 1; in stock: subtract is not 1 or quantity > 0 (null reads 0).
SELECT shop_id, product_id,
       coalesce(status, 0) = 1 AS visible,
       coalesce(subtract, 0) <> 1 OR coalesce(quantity, 0) > 0 AS in_stock
FROM product
