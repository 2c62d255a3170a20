SELECT DISTINCT ON (email) email, customer_id, signup_date, batch_date, full_name,
    count(*) OVER (PARTITION BY email) AS rows_seen
FROM typed_customers WHERE passes
ORDER BY signup_date DESC NULLS LAST, customer_id DESC NULLS LAST, batch_date DESC,
    full_name DESC NULLS LAST
