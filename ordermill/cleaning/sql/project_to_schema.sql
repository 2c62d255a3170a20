SELECT * EXCLUDE (batch_date) FROM clean_orders
