SELECT * FROM (
    SELECT batch_date, 'customers' AS table_name, concat(customer_id) AS row_key,
        'signup_date' AS column_name, raw_date AS raw_value
    FROM typed_customers WHERE signup_date IS NULL
    UNION ALL
    SELECT batch_date, 'customers', concat(customer_id), 'is_active', raw_flag
    FROM typed_customers WHERE is_active IS NULL
    UNION ALL
    SELECT batch_date, 'orders', concat(order_id), 'order_ts', raw_ts
    FROM typed_orders WHERE order_ts IS NULL
    UNION ALL
    SELECT batch_date, 'orders', concat(order_id), 'total_amount', raw_amount
    FROM typed_orders WHERE total_amount IS NULL
    UNION ALL
    SELECT batch_date, 'order_items', concat(order_id, '/', line_no), 'quantity', raw_quantity
    FROM typed_order_items WHERE quantity IS NULL
    UNION ALL
    SELECT batch_date, 'order_items', concat(order_id, '/', line_no), 'unit_price', raw_price
    FROM typed_order_items WHERE unit_price IS NULL
)
WHERE trim(raw_value, ' ') <> ''
