-- Upserts for existing products whose on-sale state differs between 2026-05-01 and 2026-06-01
-- (00:00:00 UTC); a sale runs from the start of its start date to the start of its end date.
WITH s AS (
  SELECT shop_id, product_id,
         date_start = '0000-00-00' OR (regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       AND try_strptime(date_start, '%Y-%m-%d') <= TIMESTAMP '2026-05-01 00:00:00') AS started_then,
         date_end = '0000-00-00' OR (regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(date_end, '%Y-%m-%d') >= TIMESTAMP '2026-05-01 00:00:00') AS running_then,
         date_start = '0000-00-00' OR (regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       AND try_strptime(date_start, '%Y-%m-%d') <= TIMESTAMP '2026-06-01 00:00:00') AS started_now,
         date_end = '0000-00-00' OR (regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(date_end, '%Y-%m-%d') >= TIMESTAMP '2026-06-01 00:00:00') AS running_now
  FROM product_special WHERE special IS NULL OR special > 0),
st AS (
  SELECT shop_id, product_id,
         coalesce(bool_or(coalesce(started_then AND running_then, false)), false) AS on_sale_then,
         coalesce(bool_or(coalesce(started_now AND running_now, false)), false) AS on_sale_now
  FROM s GROUP BY shop_id, product_id)
SELECT st.shop_id, st.product_id AS object_id, 'upsert' AS op, st.on_sale_now
FROM st
WHERE st.on_sale_then <> st.on_sale_now
  AND EXISTS (SELECT 1 FROM product p WHERE p.shop_id = st.shop_id AND p.product_id = st.product_id)
