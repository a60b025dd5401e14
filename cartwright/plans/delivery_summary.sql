-- Per run: batches, items and reports delivered, last success and last unresolved error.
WITH r AS (
  SELECT DISTINCT * FROM delivery_log WHERE kind IN ('ingest', 'report')),
e AS (
  SELECT *, status BETWEEN 200 AND 299 AS ok,
         CASE WHEN status BETWEEN 200 AND 299 THEN 'accepted'
              WHEN status IN (0, 401, 408, 409, 423, 425, 429) OR status >= 500 THEN 'retry'
              ELSE 'refused' END AS outcome,
         'HTTP ' || CAST(status AS VARCHAR) || ': ' ||
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.message') = 'VARCHAR'
                     AND json_extract_string(body, '$.message') <> ''
                THEN json_extract_string(body, '$.message')
                ELSE left(body, 500) END AS err
  FROM r),
a AS (
  SELECT shop_id, run_id,
         count(*) FILTER (WHERE kind = 'ingest') AS batches,
         CAST(coalesce(sum(items) FILTER (WHERE kind = 'ingest' AND ok), 0) AS BIGINT) AS items_delivered,
         count(*) FILTER (WHERE kind = 'report' AND outcome = 'accepted') AS reports_accepted,
         count(*) FILTER (WHERE kind = 'report' AND outcome = 'refused') AS reports_refused,
         max(ts) FILTER (WHERE ok) AS last_success,
         max((ts, seq)) FILTER (WHERE ok) AS last_ok,
         max((ts, seq)) FILTER (WHERE NOT ok) AS last_bad,
         arg_max(err, (ts, seq)) FILTER (WHERE NOT ok) AS last_err
  FROM e GROUP BY shop_id, run_id)
SELECT shop_id, run_id, batches, items_delivered, reports_accepted, reports_refused, last_success,
       CASE WHEN last_bad IS NOT NULL AND (last_ok IS NULL OR last_ok < last_bad) THEN last_err END AS last_error
FROM a
