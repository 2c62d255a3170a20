SELECT batch_date, email, sent.customer_id, holder.customer_id AS stored_customer_id
FROM clean_customers sent JOIN stored_customers holder USING (email)
WHERE sent.customer_id NOT IN (SELECT customer_id FROM stored_customers)
