SELECT batch_date,
    IF(regexp_full_match(v[1], ' *[+-]?\d+ *'), TRY_CAST(v[1] AS BIGINT), NULL) AS order_id,
    IF(regexp_full_match(v[2], ' *[+-]?\d+ *'), TRY_CAST(v[2] AS INTEGER), NULL) AS line_no,
    v[3] AS sku, v[4] AS quantity, v[5] AS unit_price, v[6] AS category
FROM csv_records WHERE feed = 'order_items'
