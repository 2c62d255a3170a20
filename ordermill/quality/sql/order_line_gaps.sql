SELECT order_id, count(*) AS line_count, max(line_no) - count(*) AS missing_lines
FROM stored_order_items WHERE line_no > 0 GROUP BY order_id HAVING missing_lines > 0
