SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, total_amount,
    epoch_us(order_ts) - lag(epoch_us(order_ts)) OVER alike AS gap_micros
FROM stored_orders
WINDOW alike AS (PARTITION BY customer_id, total_amount, currency ORDER BY order_ts, order_id)
QUALIFY gap_micros <= 300000000
