-- Each search add with the time its product's touch stays the latest: the next add's t.
WITH adds AS (
  WITH h AS (SELECT DISTINCT * FROM hook_events),
  r AS (
    SELECT *,
           CASE WHEN contains(route, '.') THEN regexp_extract(route, '^(.*)\.[^.]*$', 1)
                ELSE regexp_extract(route, '^(.*)/[^/]*$', 1) END AS path,
           lower(CASE WHEN contains(route, '.') THEN string_split(route, '.')[-1]
                      ELSE string_split(route, '/')[-1] END) AS method,
           CAST(json_extract(args, '$.ns_q') AS VARCHAR) AS jq,
           CAST(json_extract(args, '$.ns_search') AS VARCHAR) AS js,
           CAST(json_extract(args, '$.product_id') AS VARCHAR) AS jp
    FROM h),
  t AS (
    SELECT shop_id, seq, session_id, ts,
           json_type(js) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             AND (CASE WHEN json_type(js) = 'VARCHAR' THEN json_extract_string(js, '$') ELSE js END) = '1' AS flag_ok,
           coalesce(TRY_CAST(regexp_extract(
             CASE WHEN json_type(jp) = 'VARCHAR' THEN json_extract_string(jp, '$')
                  WHEN json_type(jp) = 'BOOLEAN' THEN CASE WHEN jp = 'true' THEN '1' ELSE '' END
                  WHEN json_type(jp) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN jp ELSE '' END,
             '^[ \t\n\r\x0B\f]*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS product_id,
           CASE WHEN json_type(jq) = 'VARCHAR' THEN json_extract_string(jq, '$')
                WHEN json_type(jq) = 'BOOLEAN' THEN CASE WHEN jq = 'true' THEN '1' ELSE '' END
                WHEN json_type(jq) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN jq
                ELSE '' END AS raw
    FROM r WHERE ends_with(path, 'checkout/cart') AND method = 'add')
  SELECT shop_id, seq, session_id, CAST(floor(epoch(ts)) AS BIGINT) AS t, product_id,
         substring(trim(regexp_replace(regexp_replace(raw, '[\x00-\x1F\x7F]+', ' ', 'g'),
                                       '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
                                       ' ', 'g'), ' '), 1, 128) AS q
  FROM t WHERE flag_ok AND product_id > 0 AND session_id IS NOT NULL AND session_id <> ''
)
SELECT shop_id, session_id, product_id, seq, q, t,
       lead(t) OVER (PARTITION BY shop_id, session_id, product_id ORDER BY t, seq) AS valid_until
FROM adds
