SELECT country_code, customer_id, c.full_name, lifetime_spend, total_orders,
    rank() OVER (PARTITION BY country_code ORDER BY lifetime_spend DESC) AS spend_rank
FROM customer_spend_ranking JOIN stored_customers c USING (customer_id)
QUALIFY
    row_number() OVER (PARTITION BY country_code ORDER BY lifetime_spend DESC, customer_id) <= 10
