-- The fields that each feed expects.
SELECT * FROM (VALUES
    ('customers',
        ['customer_id', 'email', 'full_name', 'signup_date', 'country_code', 'is_active']),
    ('orders', ['order_id', 'customer_id', 'order_ts', 'status', 'total_amount', 'currency']),
    ('order_items', ['order_id', 'line_no', 'sku', 'quantity', 'unit_price', 'category'])
) AS feeds (feed, wanted)
