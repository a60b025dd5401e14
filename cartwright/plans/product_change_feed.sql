-- Admin product hook calls to (object_id, op); copies without a returned id are left out.
WITH h AS (SELECT DISTINCT * FROM hook_events),
r AS (
  SELECT *,
         CASE WHEN contains(route, '.') THEN regexp_extract(route, '^(.*)\.[^.]*$', 1)
              ELSE regexp_extract(route, '^(.*)/[^/]*$', 1) END AS path,
         lower(CASE WHEN contains(route, '.') THEN string_split(route, '.')[-1]
                    ELSE string_split(route, '/')[-1] END) AS method
  FROM h),
p AS (
  SELECT *, CASE WHEN method IN ('addproduct', 'copyproduct') THEN output
                 ELSE CAST(json_extract(args, '$[0]') AS VARCHAR) END AS id_json
  FROM r
  WHERE ends_with(path, 'catalog/product')
    AND method IN ('addproduct', 'copyproduct', 'editproduct', 'deleteproduct')
    AND NOT (method = 'copyproduct' AND (output IS NULL OR trim(output) = 'null'))),
i AS (
  SELECT *, CASE WHEN json_type(id_json) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_json AS BIGINT)
                 WHEN json_type(id_json) = 'VARCHAR'
                      AND regexp_full_match(json_extract_string(id_json, '$'), '[+-]?[0-9]+')
                 THEN TRY_CAST(json_extract_string(id_json, '$') AS BIGINT) END AS object_id
  FROM p)
SELECT shop_id, seq, ts, object_id, CASE WHEN method = 'deleteproduct' THEN 'delete' ELSE 'upsert' END AS op,
       method
FROM i WHERE object_id > 0
