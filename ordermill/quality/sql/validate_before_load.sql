WITH findings AS (
    SELECT batch_date, 'customers' AS table_name,
        customer_id IS NULL OR full_name IS NULL OR signup_date IS NULL OR is_active IS NULL AS bad,
        count(customer_id) OVER (PARTITION BY batch_date, customer_id) > 1 AS repeated,
        length(rtrim(country_code, ' ')) > 2 AS wide, false AS broken, false AS taken
    FROM clean_customers
    UNION ALL
    SELECT batch_date, 'customers', false, false, false, false, true FROM check_unique_email
    UNION ALL
    SELECT batch_date, 'orders',
        order_id IS NULL OR order_ts IS NULL OR total_amount IS NULL OR currency IS NULL,
        count(order_id) OVER (PARTITION BY batch_date, order_id) > 1,
        length(rtrim(currency, ' ')) > 3, false, false
    FROM clean_orders
    UNION ALL
    SELECT batch_date, 'order_items',
        line_no IS NULL OR sku IS NULL OR quantity IS NULL OR unit_price IS NULL
            OR category IS NULL,
        count(line_no) OVER (PARTITION BY batch_date, order_id, line_no) > 1,
        false, unit_price = 0, false
    FROM clean_order_items
)
SELECT batch_date, table_name, count(*) FILTER (bad) AS bad_values,
    count(*) FILTER (repeated) AS repeated_keys, count(*) FILTER (wide) AS too_wide,
    count(*) FILTER (broken) AS broken_rules, count(*) FILTER (taken) AS taken_emails,
    batch_date NOT IN (
        SELECT batch_date FROM findings WHERE bad OR repeated OR wide OR broken OR taken
    ) AS delivery_passes
FROM row_count_audit LEFT JOIN findings USING (batch_date, table_name)
GROUP BY batch_date, table_name
