SELECT order_id, line_no, sku, quantity, unit_price, category,
    customer_id, order_ts, status, currency, email, country_code, line_revenue,
    strftime(order_date, '%Y-%m') AS order_month
FROM line_revenue JOIN dated_orders USING (order_id) JOIN stored_customers USING (customer_id)
