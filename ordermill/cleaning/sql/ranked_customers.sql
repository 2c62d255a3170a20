-- The typed customer rows, numbered within their delivery and email from the one that is kept.
SELECT *, row_number() OVER (
    PARTITION BY batch_date, email
    ORDER BY signup_date DESC NULLS LAST, customer_id DESC NULLS LAST, full_name DESC NULLS LAST,
        country_code DESC NULLS LAST, is_active DESC NULLS LAST) AS place
FROM typed_customers
