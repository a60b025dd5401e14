-- Resync requests: start a backfill (or only record it while one runs) once per new token.
WITH d AS (SELECT DISTINCT * FROM delivery_log WHERE kind = 'status'),
r AS (
  SELECT shop_id, seq, ts, backfill_active,
         CAST(json_extract(body, '$.resync.required') AS VARCHAR) AS req,
         CAST(json_extract(body, '$.resync.token') AS VARCHAR) AS tok
  FROM d WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
q AS (
  SELECT shop_id, seq, ts, backfill_active, json_extract_string(tok, '$') AS token
  FROM r
  WHERE json_type(tok) = 'VARCHAR' AND json_extract_string(tok, '$') <> ''
    AND CASE WHEN json_type(req) = 'BOOLEAN' THEN req = 'true'
             WHEN json_type(req) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(req AS DOUBLE) <> 0
             WHEN json_type(req) = 'VARCHAR' THEN json_extract_string(req, '$') NOT IN ('', '0')
             ELSE false END),
done AS (
  SELECT shop_id, arg_max(value, setting_id) AS done FROM shop_setting
  WHERE store_id = 0 AND key = 'module_searchsync_resync_token_done' GROUP BY shop_id)
SELECT q.shop_id, q.seq, q.token,
       CASE WHEN q.token = coalesce(lag(q.token) OVER (PARTITION BY q.shop_id ORDER BY q.ts, q.seq),
                                    coalesce(done.done, '')) THEN 'acknowledge'
            WHEN coalesce(q.backfill_active, false) THEN 'record_only'
            ELSE 'start_backfill' END AS action
FROM q LEFT JOIN done ON done.shop_id = q.shop_id
