SELECT order_id, order_ts, order_date FROM dated_orders
