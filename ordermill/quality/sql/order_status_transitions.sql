SELECT batch_date, from_status, status AS to_status, count(*) AS orders_count
FROM (
    SELECT *,
        lag(status) OVER (PARTITION BY order_id ORDER BY batch_date NULLS FIRST) AS from_status
    FROM (
        SELECT order_id, batch_date, min(status) AS status
        FROM filter_valid_status WHERE order_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT filter_valid_status.status) = 1
        UNION ALL SELECT order_id, NULL, status FROM stored_orders
    )
)
WHERE from_status IS NOT NULL GROUP BY ALL
