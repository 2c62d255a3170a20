SELECT merged.*, CASE WHEN held.order_id IS NULL THEN 'inserted'
    WHEN merged = held THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (
    SELECT DISTINCT ON (order_id) * EXCLUDE (batch_date)
    FROM (FROM stored_orders UNION ALL BY NAME FROM valid_orders)
    ORDER BY batch_date DESC NULLS LAST
) AS merged LEFT JOIN stored_orders held ON merged.order_id = held.order_id
