SELECT customer_id, email, sum(total_amount)::DECIMAL(22, 2) AS lifetime_spend,
    count(*) AS total_orders, count(batch_date) AS streamed_orders
FROM stored_customers JOIN (
    SELECT customer_id, total_amount, NULL::DATE AS batch_date FROM stored_orders
    UNION ALL (
        SELECT DISTINCT ON (order_id) customer_id, total_amount, batch_date
        FROM typed_orders
        ANTI JOIN stored_orders USING (order_id)
        SEMI JOIN stored_customers USING (customer_id)
        WHERE passes AND order_id IS NOT NULL AND total_amount IS NOT NULL
        ORDER BY batch_date, customer_id, total_amount
    )
) USING (customer_id)
GROUP BY ALL
