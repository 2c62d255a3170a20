SELECT sku, category, sum(quantity)::BIGINT AS total_units_sold,
    sum(quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(33, 2) AS total_revenue,
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM (
    SELECT DISTINCT ON (order_id, line_no) * FROM typed_order_items
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND sku IS NOT NULL AND category IS NOT NULL
        AND quantity > 0 AND unit_price > 0
    ORDER BY batch_date, sku, category, quantity, unit_price
)
GROUP BY sku, category ORDER BY revenue_rank, sku, category LIMIT 10
