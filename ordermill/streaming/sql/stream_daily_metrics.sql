SELECT (order_ts AT TIME ZONE 'UTC')::DATE AS date, count(*) AS orders_count,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
    ((sign(total_revenue) * ((abs(total_revenue * 200)::HUGEINT + count(*)) // (2 * count(*))))
        ::DECIMAL(20, 0) * 0.01)::DECIMAL(12, 2) AS average_order_value
FROM (
    SELECT DISTINCT ON (order_id) * FROM typed_orders
    WHERE passes AND order_id IS NOT NULL AND order_ts IS NOT NULL AND total_amount IS NOT NULL
    ORDER BY batch_date, order_ts, total_amount
)
GROUP BY date
