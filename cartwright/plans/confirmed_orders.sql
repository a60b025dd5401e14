-- Status events whose stored status is in the shop's confirmed status set.
WITH feed AS (
  WITH h AS (SELECT DISTINCT * FROM hook_events),
  r AS (
    SELECT *,
           CASE WHEN contains(route, '.') THEN regexp_extract(route, '^(.*)\.[^.]*$', 1)
                ELSE regexp_extract(route, '^(.*)/[^/]*$', 1) END AS path,
           lower(CASE WHEN contains(route, '.') THEN string_split(route, '.')[-1]
                      ELSE string_split(route, '/')[-1] END) AS method,
           CAST(json_extract(args, '$[0]') AS VARCHAR) AS a0,
           CAST(json_extract(args, '$[1]') AS VARCHAR) AS a1
    FROM h),
  k AS (
    SELECT *,
           CASE method WHEN 'addorder' THEN 'created' WHEN 'editorder' THEN 'edited'
                       WHEN 'addorderhistory' THEN 'status' WHEN 'addhistory' THEN 'status' END AS kind,
           CASE WHEN json_type(output) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(output AS BIGINT)
                WHEN json_type(output) = 'VARCHAR' AND regexp_full_match(json_extract_string(output, '$'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(output, '$') AS BIGINT) END AS out_id,
           CASE WHEN json_type(a0) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(a0 AS BIGINT)
                WHEN json_type(a0) = 'VARCHAR' AND regexp_full_match(json_extract_string(a0, '$'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(a0, '$') AS BIGINT) END AS arg_id,
           CASE WHEN json_type(a1) = 'VARCHAR' THEN json_extract_string(a1, '$')
                WHEN json_type(a1) = 'BOOLEAN' THEN CASE WHEN a1 = 'true' THEN '1' ELSE '' END
                WHEN json_type(a1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN a1 END AS a1_text
    FROM r WHERE ends_with(path, 'checkout/order')),
  e AS (
    SELECT shop_id, seq, ts, session_id, kind,
           CASE WHEN out_id > 0 THEN out_id WHEN arg_id > 0 THEN arg_id END AS order_id,
           coalesce(TRY_CAST(regexp_extract(coalesce(a1_text, ''), '^[ \t\n\r\x0B\f]*([+-]?[0-9]+)', 1) AS BIGINT), 0)
             AS status_arg
    FROM k WHERE kind IS NOT NULL)
  SELECT shop_id, seq, ts, session_id, order_id, kind,
         CAST(CASE WHEN kind <> 'status' THEN
           count(*) FILTER (WHERE kind <> 'status')
             OVER (PARTITION BY shop_id, order_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) END AS INTEGER) AS revision,
         CAST(CASE WHEN kind = 'status' THEN status_arg
              ELSE coalesce(last_value(CASE WHEN kind = 'status' THEN status_arg END IGNORE NULLS)
                     OVER (PARTITION BY shop_id, order_id ORDER BY ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS INTEGER) AS stored_status
  FROM e WHERE order_id IS NOT NULL
),
confirmed AS (
  WITH v AS (
    SELECT row_number() OVER () AS rid, shop_id, value,
           CASE WHEN json_valid(value) THEN json_type(value) END AS jt
    FROM shop_setting WHERE key IN ('config_processing_status', 'config_complete_status')),
  json_el AS (
    SELECT shop_id, unnest(json_extract(value, '$[*]')) AS e FROM v WHERE jt = 'ARRAY'
    UNION ALL
    SELECT shop_id, unnest(json_extract(value, '$.*')) AS e FROM v WHERE jt = 'OBJECT'),
  json_ids AS (
    SELECT shop_id,
           CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(e AS VARCHAR) AS BIGINT)
                WHEN json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT) END AS status_id
    FROM json_el),
  php_tok AS (
    SELECT rid, shop_id, t.tok, t.pos
    FROM v, unnest(regexp_extract_all(regexp_extract(value, '^a:[0-9]+:\{(.*)\}$', 1),
                                     '(i:-?[0-9]+|s:[0-9]+:"[^"]*"|[bd]:[^;]*|N);', 1))
         WITH ORDINALITY AS t(tok, pos)
    WHERE (jt IS NULL OR jt NOT IN ('ARRAY', 'OBJECT')) AND regexp_matches(value, '^a:[0-9]+:\{')),
  php_ids AS (
    SELECT shop_id,
           CASE WHEN starts_with(tok, 'i:') THEN TRY_CAST(substr(tok, 3) AS BIGINT)
                WHEN regexp_full_match(tok, 's:[0-9]+:"[0-9]+"') THEN TRY_CAST(regexp_extract(tok, '"([0-9]+)"', 1) AS BIGINT)
           END AS status_id
    FROM php_tok WHERE pos % 2 = 0),
  plain AS (
    SELECT shop_id, TRY_CAST(value AS BIGINT) AS status_id
    FROM v WHERE (jt IS NULL OR jt NOT IN ('ARRAY', 'OBJECT')) AND NOT regexp_matches(value, '^a:[0-9]+:\{')
      AND regexp_full_match(value, '-?[0-9]+'))
  SELECT DISTINCT shop_id, CAST(status_id AS INTEGER) AS status_id
  FROM (SELECT * FROM json_ids UNION ALL SELECT * FROM php_ids UNION ALL SELECT * FROM plain)
  WHERE status_id > 0
)
SELECT f.shop_id, f.order_id, f.seq, f.ts, f.stored_status
FROM feed f JOIN confirmed c ON c.shop_id = f.shop_id AND c.status_id = f.stored_status
WHERE f.kind = 'status' AND f.stored_status > 0
