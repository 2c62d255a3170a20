SELECT sku,
    (((2 * cents + n) // (2 * n))::DECIMAL(20, 0) * 0.01)::DECIMAL(12, 2) AS average_unit_price
FROM (
    SELECT sku, sum(quantity) AS n, sum(line_revenue * 100)::HUGEINT AS cents
    FROM line_revenue GROUP BY ALL
)
