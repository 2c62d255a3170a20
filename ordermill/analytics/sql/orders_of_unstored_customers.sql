SELECT order_id, o.customer_id, order_ts, nullif(status, '') AS status, total_amount
FROM typed_orders o LEFT JOIN stored_customers c ON o.customer_id = c.customer_id
WHERE c.customer_id IS NULL
