-- Specials running at 2026-06-01 00:00:00 UTC; a sale ends at the start of its end date.
SELECT DISTINCT shop_id, product_id
FROM product_special
WHERE (date_start = '0000-00-00'
       OR (regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(date_start, '%Y-%m-%d') <= TIMESTAMP '2026-06-01 00:00:00'))
  AND (date_end = '0000-00-00'
       OR (regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(date_end, '%Y-%m-%d') >= TIMESTAMP '2026-06-01 00:00:00'))
  AND (special IS NULL OR special > 0)
