-- Trimmed sku, else trimmed model, else null (trim: space, tab, LF, CR, NUL, VT).
SELECT shop_id, product_id,
       coalesce(nullif(trim(sku, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)), ''),
                nullif(trim(model, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)), '')) AS sku
FROM product
