SELECT * FROM stored_orders ORDER BY total_amount DESC, order_id LIMIT 10
