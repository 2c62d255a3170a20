SELECT batch_date, 'orders' AS table_name, concat(order_id) AS row_key, customer_id AS parent_id
FROM vw_dq_orphan_orders
UNION ALL
SELECT batch_date, 'order_items', concat(order_id, '/', line_no), order_id FROM orphan_items
