SELECT batch_date, 'orders' AS table_name, customer_id AS parent_id, count(*) AS child_rows
FROM raw_orders
ANTI JOIN stored_customers USING (customer_id)
ANTI JOIN raw_customers USING (batch_date, customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT batch_date, 'order_items', order_id, count(*)
FROM raw_order_items
ANTI JOIN stored_orders USING (order_id)
ANTI JOIN raw_orders USING (batch_date, order_id)
WHERE order_id IS NOT NULL GROUP BY ALL
