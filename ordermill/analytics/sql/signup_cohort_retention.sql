SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS buyers, count(*) AS orders_count,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue, buyers / cohort_size AS retention
FROM dated_orders JOIN (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stored_customers
) USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
