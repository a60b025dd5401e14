-- One pending change per product: the last arrival sets op and version, the first sets the queue slot.
WITH h AS (SELECT DISTINCT * FROM hook_events),
r AS (
  SELECT *,
         CASE WHEN contains(route, '.') THEN regexp_extract(route, '^(.*)\.[^.]*$', 1)
              ELSE regexp_extract(route, '^(.*)/[^/]*$', 1) END AS path,
         lower(CASE WHEN contains(route, '.') THEN string_split(route, '.')[-1]
                    ELSE string_split(route, '/')[-1] END) AS method
  FROM h),
calls AS (
  SELECT *, method = 'copyproduct' AND (output IS NULL OR trim(output) = 'null') AS copy_without_id,
         CASE WHEN method IN ('addproduct', 'copyproduct') THEN output
              ELSE CAST(json_extract(args, '$[0]') AS VARCHAR) END AS id_json
  FROM r
  WHERE ends_with(path, 'catalog/product')
    AND method IN ('addproduct', 'copyproduct', 'editproduct', 'deleteproduct')),
feed AS (
  SELECT shop_id, seq, ts, CASE WHEN method = 'deleteproduct' THEN 'delete' ELSE 'upsert' END AS op,
         CASE WHEN json_type(id_json) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_json AS BIGINT)
              WHEN json_type(id_json) = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(id_json, '$'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(id_json, '$') AS BIGINT) END AS object_id
  FROM calls WHERE NOT copy_without_id),
copies AS (
  SELECT c.shop_id, c.seq, c.ts, 'upsert' AS op,
         (SELECT max(p.product_id) FROM product p WHERE p.shop_id = c.shop_id AND p.created_at <= c.ts) AS object_id
  FROM calls c WHERE copy_without_id),
changes AS (
  SELECT * FROM feed WHERE object_id > 0
  UNION ALL SELECT * FROM copies WHERE object_id IS NOT NULL)
SELECT shop_id, 'product' AS object_type, object_id, arg_max(op, seq) AS op,
       epoch_us(arg_max(ts, seq)) // 1000 AS version, min(seq) AS queue_pos
FROM changes GROUP BY shop_id, object_id
