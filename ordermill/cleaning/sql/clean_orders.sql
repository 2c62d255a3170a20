SELECT batch_date, order_id, customer_id, order_ts, status, total_amount, currency
FROM typed_orders SEMI JOIN clean_customers USING (batch_date, customer_id)
WHERE passes
