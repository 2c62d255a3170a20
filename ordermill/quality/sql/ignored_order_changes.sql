SELECT batch_date, order_id,
    concat_ws(',',
        IF(sent.customer_id <> held.customer_id, 'customer_id', NULL),
        IF(sent.order_ts <> held.order_ts, 'order_ts', NULL),
        IF(sent.status <> held.status, 'status', NULL),
        IF(sent.total_amount <> held.total_amount, 'total_amount', NULL),
        IF(sent.currency <> held.currency, 'currency', NULL)) AS changed_columns,
    held.status AS stored_status, sent.status AS sent_status,
    sent.total_amount - held.total_amount AS amount_change
FROM valid_orders sent JOIN stored_orders held USING (order_id)
WHERE changed_columns <> ''
