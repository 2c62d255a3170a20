SELECT email, count(DISTINCT customer_id) AS duplicate_count,
    array_to_string(list_sort(list(DISTINCT customer_id)), ', ') AS customer_ids,
    min(signup_date) AS earliest_signup
FROM typed_customers WHERE passes AND customer_id IS NOT NULL
GROUP BY email HAVING duplicate_count > 1
