SELECT order_month, sku, category, sum(quantity)::BIGINT AS total_units_sold,
    sum(line_revenue)::DECIMAL(33, 2) AS total_revenue,
    rank() OVER (PARTITION BY order_month, category ORDER BY total_revenue DESC) AS revenue_rank
FROM line_revenue JOIN dated_orders USING (order_id)
GROUP BY order_month, sku, category
QUALIFY
    row_number() OVER (PARTITION BY order_month, category ORDER BY total_revenue DESC, sku) <= 10
