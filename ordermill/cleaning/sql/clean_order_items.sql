SELECT batch_date, order_id, line_no, sku, quantity, unit_price, category
FROM typed_order_items SEMI JOIN clean_orders USING (batch_date, order_id)
WHERE passes
