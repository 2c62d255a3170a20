SELECT currency, n AS orders_count,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(20, 0) * 0.01)::DECIMAL(12, 2)
        AS average_order_value
FROM (
    SELECT currency, count(*) AS n, sum(total_amount * 100)::HUGEINT AS cents
    FROM stored_orders GROUP BY ALL
)
