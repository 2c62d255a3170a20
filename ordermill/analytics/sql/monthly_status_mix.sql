SELECT order_month, status, currency, count(*) AS orders_count,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM dated_orders GROUP BY ALL
