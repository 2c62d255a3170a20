WITH seen AS (
    SELECT batch_date, table_name, false AS kept FROM id_to_text
    UNION ALL SELECT batch_date, 'customers', true FROM clean_customers
    UNION ALL SELECT batch_date, 'orders', true FROM clean_orders
    UNION ALL SELECT batch_date, 'order_items', true FROM clean_order_items
    UNION ALL SELECT DISTINCT batch_date, unnest(['customers', 'orders', 'order_items']), NULL
    FROM id_to_text
)
SELECT batch_date, table_name, count(*) FILTER (NOT kept) AS rows_read,
    count(*) FILTER (kept) AS rows_kept, rows_read - rows_kept AS rows_rejected
FROM seen GROUP BY batch_date, table_name
