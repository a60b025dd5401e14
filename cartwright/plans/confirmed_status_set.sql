-- Positive status ids each shop counts as a confirmed sale: the processing and complete status
-- values of every store, read as JSON list/object elements, PHP-serialised array values or one integer.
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
