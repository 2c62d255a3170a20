SELECT batch_date, order_id, raw_amount, total_amount FROM typed_orders
