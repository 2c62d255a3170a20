SELECT batch_date, 'customers' AS table_name, concat(customer_id) AS row_key,
    IF(passes, 'duplicate_email', 'invalid_email') AS reject_reason,
    json_object('email', raw_email)::VARCHAR AS detail
FROM ranked_customers WHERE NOT passes OR place > 1
UNION ALL
SELECT batch_date, 'orders', concat(order_id), 'invalid_status',
    json_object('status', status)::VARCHAR
FROM typed_orders WHERE NOT passes
UNION ALL
SELECT batch_date, 'orders', concat(order_id), 'unknown_customer',
    json_object('customer_id', customer_id)::VARCHAR
FROM vw_dq_orphan_orders
UNION ALL
SELECT batch_date, 'order_items', concat(order_id, '/', line_no), 'non_positive_value',
    json_object('quantity', raw_quantity, 'unit_price', raw_price)::VARCHAR
FROM typed_order_items WHERE NOT passes
UNION ALL
SELECT batch_date, 'order_items', concat(order_id, '/', line_no), 'unknown_order',
    json_object('order_id', order_id)::VARCHAR
FROM orphan_items
