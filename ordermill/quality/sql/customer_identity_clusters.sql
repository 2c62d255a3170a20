WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, email FROM typed_customers WHERE passes AND customer_id IS NOT NULL
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN holders a ON a.customer_id = reach.other JOIN holders b USING (email)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
