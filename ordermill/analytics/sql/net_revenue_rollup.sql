SELECT currency, period_label, count(*) AS orders_count, count(DISTINCT customer_id) AS buyers,
    sum(total_amount)::DECIMAL(22, 2) AS gross_revenue,
    coalesce(sum(total_amount) FILTER (status = 'cancelled'), 0)::DECIMAL(22, 2)
        AS cancelled_amount,
    coalesce(sum(total_amount) FILTER (status = 'refunded'), 0)::DECIMAL(22, 2) AS refunded_amount,
    (gross_revenue - cancelled_amount - refunded_amount)::DECIMAL(22, 2) AS net_revenue
FROM (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])
        AS period_label
    FROM dated_orders
)
GROUP BY currency, period_label
