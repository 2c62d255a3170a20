SELECT batch_date, order_id, raw_ts, order_ts, (order_ts AT TIME ZONE 'UTC')::DATE AS order_date
FROM typed_orders
