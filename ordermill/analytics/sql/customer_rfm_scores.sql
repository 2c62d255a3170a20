SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER ())::INTEGER
        AS spend_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(*) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS lifetime_spend
    FROM dated_orders GROUP BY customer_id
)
