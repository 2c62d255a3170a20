SELECT batch_date, order_id, customer_id, order_ts, status, total_amount
FROM typed_orders ANTI JOIN clean_customers USING (batch_date, customer_id)
WHERE passes
