SELECT email, list_no, string_agg(customer_id, ', ' ORDER BY customer_id) AS customer_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY email ORDER BY customer_id) + 99) // 100 AS list_no
    FROM (
        SELECT DISTINCT email, customer_id
        FROM typed_customers WHERE passes AND customer_id IS NOT NULL
    )
)
GROUP BY email, list_no
