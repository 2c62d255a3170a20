SELECT batch_date, 'customers' AS table_name, concat(customer_id) AS row_key,
    count(*) AS row_count, count(DISTINCT r) AS distinct_rows
FROM raw_customers r WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT batch_date, 'orders', concat(order_id), count(*), count(DISTINCT r)
FROM raw_orders r WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT batch_date, 'order_items', concat(order_id, '/', line_no), count(*), count(DISTINCT r)
FROM raw_order_items r WHERE order_id IS NOT NULL AND line_no IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
