SELECT date_trunc('month', order_date)::DATE AS order_month, batch_date, count(*) AS new_orders,
    max(batch_date - order_date)::INTEGER AS max_delay_days,
    sum(count(*)) OVER (PARTITION BY order_month ORDER BY batch_date)
        / sum(count(*)) OVER (PARTITION BY order_month) AS share_arrived
FROM (
    SELECT DISTINCT ON (order_id) *
    FROM parse_mixed_timestamp ANTI JOIN stored_orders USING (order_id)
    WHERE order_id IS NOT NULL AND order_ts IS NOT NULL ORDER BY batch_date, order_ts
)
GROUP BY order_month, batch_date
