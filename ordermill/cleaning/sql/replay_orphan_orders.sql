SELECT batch_date, order_id, customer_id,
    CASE WHEN is_stored THEN 'stored' WHEN came_earlier THEN 'earlier'
        WHEN comes_on IS NOT NULL THEN 'later' ELSE 'waiting' END AS resolution,
    IF(is_stored OR came_earlier, batch_date, comes_on) AS release_date
FROM (
    SELECT o.*,
        EXISTS (FROM stored_customers s WHERE s.customer_id = o.customer_id) AS is_stored,
        EXISTS (FROM clean_customers c
            WHERE c.customer_id = o.customer_id AND c.batch_date < o.batch_date) AS came_earlier,
        (SELECT min(c.batch_date) FROM clean_customers c
            WHERE c.customer_id = o.customer_id AND c.batch_date > o.batch_date) AS comes_on
    FROM vw_dq_orphan_orders o
)
