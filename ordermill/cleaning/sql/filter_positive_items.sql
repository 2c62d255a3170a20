SELECT order_id, line_no, raw_sku AS sku, raw_quantity AS quantity, raw_price AS unit_price,
    raw_category AS category, batch_date
FROM typed_order_items WHERE passes
