SELECT i.order_id, i.line_no, i.batch_date, min(o.batch_date) AS order_batch_date,
    IF(order_batch_date < i.batch_date, 0, order_batch_date - i.batch_date)::INTEGER AS wait_days
FROM raw_order_items i
LEFT JOIN filter_valid_status o
    ON i.order_id = o.order_id AND abs(o.batch_date - i.batch_date) <= 31
WHERE i.order_id IS NOT NULL AND i.line_no IS NOT NULL
GROUP BY i.order_id, i.line_no, i.batch_date
