SELECT batch_date, 'customers' AS table_name, concat(customer_id) AS row_key FROM raw_customers
UNION ALL SELECT batch_date, 'orders', concat(order_id) FROM raw_orders
UNION ALL SELECT batch_date, 'order_items', concat(order_id, '/', line_no) FROM raw_order_items
