SELECT DISTINCT ON (email) * FROM clean_customers
ORDER BY signup_date DESC NULLS LAST, customer_id DESC NULLS LAST, full_name DESC NULLS LAST,
    country_code DESC NULLS LAST, is_active DESC NULLS LAST, batch_date DESC
