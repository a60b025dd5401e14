-- Report delivery attempts classified as accepted, retry or refused.
SELECT DISTINCT shop_id, seq, ref_id AS order_id, status,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'accepted'
            WHEN status IN (0, 401, 408, 409, 423, 425, 429) OR status >= 500 THEN 'retry'
            ELSE 'refused' END AS outcome
FROM delivery_log WHERE kind = 'report'
