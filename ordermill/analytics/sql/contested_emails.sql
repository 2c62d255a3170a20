SELECT batch_date, email, count(*) AS row_count
FROM typed_customers WHERE passes GROUP BY ALL HAVING count(*) > 1
