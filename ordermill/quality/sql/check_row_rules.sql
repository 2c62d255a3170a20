SELECT batch_date, 'customers' AS table_name, concat(customer_id) AS row_key,
    'email_lowercase' AS rule_name, email AS raw_value
FROM raw_customers WHERE email <> lower(email)
UNION ALL
SELECT batch_date, 'orders', concat(order_id), 'status_allowed', status
FROM typed_orders WHERE status <> '' AND NOT passes
UNION ALL
SELECT batch_date, 'order_items', concat(order_id, '/', line_no), 'quantity_positive', raw_quantity
FROM typed_order_items WHERE quantity <= 0
UNION ALL
SELECT batch_date, 'order_items', concat(order_id, '/', line_no), 'price_positive', raw_price
FROM typed_order_items WHERE unit_price <= 0
