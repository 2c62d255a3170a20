-- The typed item rows that are dropped only for want of their order.
SELECT * FROM typed_order_items ANTI JOIN clean_orders USING (batch_date, order_id) WHERE passes
