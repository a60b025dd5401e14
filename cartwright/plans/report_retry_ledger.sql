-- Each report's state after its attempts (eight retries abandon it).
WITH o AS (
  SELECT DISTINCT shop_id, ref_id AS order_id, seq, ts,
         CASE WHEN status BETWEEN 200 AND 299 THEN 'accepted'
              WHEN status IN (0, 401, 408, 409, 423, 425, 429) OR status >= 500 THEN 'retry'
              ELSE 'refused' END AS outcome
  FROM delivery_log WHERE kind = 'report' AND ref_id IS NOT NULL),
r AS (
  SELECT *, sum(CASE WHEN outcome = 'retry' THEN 1 ELSE 0 END)
              OVER (PARTITION BY shop_id, order_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS retries
  FROM o),
c AS (
  SELECT *, outcome <> 'retry' OR retries >= 8 AS closing,
         row_number() OVER (PARTITION BY shop_id, order_id ORDER BY ts DESC, seq DESC) AS from_end
  FROM r),
first_close AS (
  SELECT shop_id, order_id, arg_min(
           CASE WHEN outcome = 'accepted' THEN 'delivered' WHEN outcome = 'refused' THEN 'refused'
                ELSE 'abandoned' END, (ts, seq)) AS state,
         arg_min(retries, (ts, seq)) AS attempts, arg_min(seq, (ts, seq)) AS last_seq
  FROM c WHERE closing GROUP BY shop_id, order_id),
last_row AS (SELECT shop_id, order_id, retries, seq FROM c WHERE from_end = 1)
SELECT l.shop_id, l.order_id, coalesce(f.state, 'retrying') AS state,
       CAST(coalesce(f.attempts, l.retries) AS INTEGER) AS attempts, coalesce(f.last_seq, l.seq) AS last_seq
FROM last_row l LEFT JOIN first_close f ON f.shop_id = l.shop_id AND f.order_id = l.order_id
