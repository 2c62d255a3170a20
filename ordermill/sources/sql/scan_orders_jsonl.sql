SELECT batch_date, order_id, customer_id, order_ts, status, total_amount, currency
FROM order_lines QUALIFY NOT bool_or(malformed) OVER (PARTITION BY file_name)
