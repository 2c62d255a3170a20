-- The mean is taken in whole cents, since DuckDB divides decimals as doubles.
SELECT order_date AS date, count(*) AS orders_count,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
    ((sign(total_revenue) * ((abs(total_revenue * 200)::HUGEINT + count(*)) // (2 * count(*))))
        ::DECIMAL(20, 0) * 0.01)::DECIMAL(12, 2) AS average_order_value
FROM dated_orders GROUP BY order_date ORDER BY order_date
