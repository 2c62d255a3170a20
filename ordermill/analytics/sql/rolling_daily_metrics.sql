SELECT date, count(*) FILTER (age = 0) AS orders_count,
    coalesce(sum(total_amount) FILTER (age = 0), 0)::DECIMAL(22, 2) AS total_revenue,
    coalesce(sum(total_amount) FILTER (age < 7), 0)::DECIMAL(32, 2) AS revenue_7d,
    count(DISTINCT customer_id) FILTER (age < 7) AS buyers_7d,
    IF(max(age) < 7, NULL, total_revenue - coalesce(sum(total_amount) FILTER (age = 7), 0))
        ::DECIMAL(23, 2) AS week_change,
    sum(total_amount)::DECIMAL(32, 2) AS running_revenue
FROM (
    SELECT date, date - order_date AS age, customer_id, total_amount
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS date
        FROM dated_orders
    ) JOIN dated_orders ON order_date <= date
)
GROUP BY date
