-- Every value of the three raw feeds as text, one per row.
SELECT 'customers' AS table_name, * FROM (
    SELECT batch_date, concat(customer_id) AS row_key, COLUMNS(* EXCLUDE (batch_date))::VARCHAR
    FROM raw_customers
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date, row_key))))
UNION ALL
SELECT 'orders', * FROM (
    SELECT batch_date, concat(order_id) AS row_key, COLUMNS(* EXCLUDE (batch_date))::VARCHAR
    FROM raw_orders
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date, row_key))))
UNION ALL
SELECT 'order_items', * FROM (
    SELECT batch_date, concat(order_id, '/', line_no) AS row_key,
        COLUMNS(* EXCLUDE (batch_date))::VARCHAR
    FROM raw_order_items
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date, row_key))))
