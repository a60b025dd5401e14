-- date_modified in epoch seconds x 1000; as_of 2026-06-01 00:00:00 UTC in ms when unusable.
SELECT shop_id, product_id,
       CASE WHEN regexp_full_match(coalesce(date_modified, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(date_modified, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                 AND epoch(try_strptime(date_modified, '%Y-%m-%d %H:%M:%S')) > 0
            THEN CAST(epoch(try_strptime(date_modified, '%Y-%m-%d %H:%M:%S')) AS BIGINT) * 1000
            ELSE 1780272000000 END AS version
FROM product
