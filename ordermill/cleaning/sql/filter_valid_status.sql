SELECT * FROM raw_orders WHERE status IN ('placed', 'shipped', 'cancelled', 'refunded')
