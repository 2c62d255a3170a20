SELECT order_id, status, total_amount, count(line_no) AS line_count,
    coalesce(sum(line_revenue), 0)::DECIMAL(33, 2) AS items_total,
    (total_amount - items_total)::DECIMAL(34, 2) AS difference
FROM stored_orders LEFT JOIN line_revenue USING (order_id)
GROUP BY order_id, status, total_amount HAVING line_count = 0 OR difference <> 0
