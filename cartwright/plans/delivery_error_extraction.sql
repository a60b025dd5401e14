-- Failed deliveries: 'HTTP n: ' + the body's top-level message, else its first 500 characters.
SELECT DISTINCT shop_id, seq, kind, status,
       'HTTP ' || CAST(status AS VARCHAR) || ': ' ||
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.message') = 'VARCHAR'
                   AND json_extract_string(body, '$.message') <> ''
              THEN json_extract_string(body, '$.message')
              ELSE left(body, 500) END AS error
FROM delivery_log WHERE NOT (status BETWEEN 200 AND 299)
