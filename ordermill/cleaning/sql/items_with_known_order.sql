SELECT * FROM raw_order_items SEMI JOIN clean_orders USING (batch_date, order_id)
