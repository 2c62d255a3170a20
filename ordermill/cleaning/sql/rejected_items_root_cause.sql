SELECT batch_date, coalesce(cause, 'order_absent') AS root_cause, count(*) AS item_rows,
    coalesce(sum(quantity::DECIMAL(19, 0) * unit_price), 0)::DECIMAL(33, 2) AS lost_revenue
FROM orphan_items LEFT JOIN (
    SELECT batch_date, order_id, CASE
        WHEN NOT bool_or(o.passes) THEN 'invalid_status'
        WHEN NOT bool_or(o.passes AND c.passes IS NOT NULL) THEN 'customer_absent'
        WHEN NOT bool_or(o.passes AND c.passes IS TRUE) THEN 'invalid_email'
        ELSE 'duplicate_email' END AS cause
    FROM typed_orders o LEFT JOIN typed_customers c USING (batch_date, customer_id)
    GROUP BY batch_date, order_id
) USING (batch_date, order_id)
GROUP BY ALL
