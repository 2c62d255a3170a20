SELECT customer_id, full_name, email, sum(total_amount)::DECIMAL(22, 2) AS lifetime_spend,
    count(*) AS total_orders, rank() OVER (ORDER BY sum(total_amount) DESC) AS spend_rank
FROM stored_customers JOIN stored_orders USING (customer_id)
GROUP BY customer_id, full_name, email
