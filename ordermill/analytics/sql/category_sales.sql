SELECT category, sum(quantity)::BIGINT AS total_units_sold,
    sum(line_revenue)::DECIMAL(33, 2) AS total_revenue
FROM line_revenue GROUP BY ALL
