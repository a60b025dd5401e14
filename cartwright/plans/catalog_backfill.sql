-- Top-level products per shop in ascending id, 500 per step.
WITH top AS (SELECT DISTINCT shop_id, product_id FROM product WHERE coalesce(master_id, 0) = 0)
SELECT shop_id, product_id AS object_id, 'upsert' AS op,
       CAST(ceil(row_number() OVER (PARTITION BY shop_id ORDER BY product_id) / 500.0) AS INTEGER) AS step
FROM top
