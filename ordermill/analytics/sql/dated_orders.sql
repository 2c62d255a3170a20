-- The stored orders with their UTC day and month.
SELECT *, (order_ts AT TIME ZONE 'UTC')::DATE AS order_date,
    date_trunc('month', order_date)::DATE AS order_month
FROM stored_orders
