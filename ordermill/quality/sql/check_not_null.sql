SELECT batch_date, table_name, row_key, column_name FROM feed_cells
WHERE column_name NOT IN ('country_code', 'is_active') AND (
    coalesce(value, '') = '' OR trim(value, ' ') = ''
    AND column_name IN ('signup_date', 'order_ts', 'total_amount', 'quantity', 'unit_price'))
