SELECT *, (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(23, 2) AS line_revenue
FROM stored_order_items
