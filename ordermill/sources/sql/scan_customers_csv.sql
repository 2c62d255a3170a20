SELECT batch_date,
    IF(regexp_full_match(v[1], ' *[+-]?\d+ *'), TRY_CAST(v[1] AS BIGINT), NULL) AS customer_id,
    v[2] AS email, v[3] AS full_name, v[4] AS signup_date, v[5] AS country_code, v[6] AS is_active
FROM csv_records WHERE feed = 'customers'
