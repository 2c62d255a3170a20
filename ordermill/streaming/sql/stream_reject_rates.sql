SELECT table_name, batch_date, count(*) AS rows_read, count(*) FILTER (NOT passes) AS rows_failed,
    rows_failed / rows_read AS fail_rate
FROM (
    SELECT 'customers' AS table_name, batch_date, passes FROM typed_customers
    UNION ALL SELECT 'orders', batch_date, passes FROM typed_orders
    UNION ALL SELECT 'order_items', batch_date, passes FROM typed_order_items
)
GROUP BY table_name, batch_date
