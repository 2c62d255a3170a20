SELECT * FROM customer_spend_ranking ORDER BY spend_rank, customer_id LIMIT 10
