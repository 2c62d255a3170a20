WITH nulls AS (
    SELECT 'customers' AS table_name, * FROM (
        SELECT count(*) - count(COLUMNS('(.+)')) AS "\1" FROM stored_customers
    ) UNPIVOT (row_count FOR column_names IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', * FROM (
        SELECT count(*) - count(COLUMNS('(.+)')) AS "\1" FROM stored_orders
    ) UNPIVOT (row_count FOR column_names IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM (
        SELECT count(*) - count(COLUMNS('(.+)')) AS "\1" FROM stored_order_items
    ) UNPIVOT (row_count FOR column_names IN (COLUMNS(*)))
)
SELECT table_name, 'bad_values' AS violation, column_names, row_count
    FROM nulls WHERE column_names <> 'country_code'
UNION ALL SELECT 'customers', 'too_wide', 'country_code', count(*)
    FROM stored_customers WHERE length(rtrim(country_code, ' ')) > 2
UNION ALL SELECT 'customers', 'broken_rules', 'email', count(*)
    FROM stored_customers WHERE email <> lower(email)
UNION ALL SELECT 'customers', 'repeated_keys', 'customer_id', count(*)
    FROM (FROM stored_customers QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
UNION ALL SELECT 'customers', 'taken_emails', 'email', count(*)
    FROM (FROM stored_customers QUALIFY count(*) OVER (PARTITION BY email) > 1)
UNION ALL SELECT 'orders', 'too_wide', 'currency', count(*)
    FROM stored_orders WHERE length(rtrim(currency, ' ')) > 3
UNION ALL SELECT 'orders', 'broken_rules', 'status', count(*)
    FROM stored_orders WHERE status NOT IN ('placed', 'shipped', 'cancelled', 'refunded')
UNION ALL SELECT 'orders', 'repeated_keys', 'order_id', count(*)
    FROM (FROM stored_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1)
UNION ALL SELECT 'orders', 'missing_parents', 'customer_id', count(*)
    FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
UNION ALL SELECT 'order_items', 'broken_rules', 'quantity', count(*)
    FROM stored_order_items WHERE quantity <= 0
UNION ALL SELECT 'order_items', 'broken_rules', 'unit_price', count(*)
    FROM stored_order_items WHERE unit_price <= 0
UNION ALL SELECT 'order_items', 'repeated_keys', 'order_id,line_no', count(*)
    FROM (FROM stored_order_items QUALIFY count(*) OVER (PARTITION BY order_id, line_no) > 1)
UNION ALL SELECT 'order_items', 'missing_parents', 'order_id', count(*)
    FROM stored_order_items ANTI JOIN stored_orders USING (order_id)
