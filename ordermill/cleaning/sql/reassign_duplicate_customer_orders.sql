SELECT batch_date, order_id, customer_id, surviving_customer_id, total_amount
FROM vw_dq_orphan_orders JOIN (
    SELECT batch_date, sent.customer_id, min(kept.customer_id) AS surviving_customer_id
    FROM typed_customers sent JOIN clean_customers kept USING (batch_date, email)
    GROUP BY ALL
) USING (batch_date, customer_id)
WHERE surviving_customer_id IS NOT NULL
