SELECT customer_id, email, full_name, signup_date, country_code, is_active,
    (row_number() OVER in_order)::INTEGER AS version_no,
    batch_date AS valid_from, lead(batch_date) OVER in_order AS valid_to
FROM (
    SELECT *, json_array(email, full_name, signup_date, country_code, is_active) AS state
    FROM (
        SELECT * FROM clean_customers
        QUALIFY count(customer_id) OVER (PARTITION BY batch_date, customer_id) = 1
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_date)
