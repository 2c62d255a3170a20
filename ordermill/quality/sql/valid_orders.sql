-- The cleaned orders that a load could take, as the table would hold them.
SELECT * REPLACE (rpad(currency, 3, ' ') AS currency)
FROM (
    SELECT * FROM clean_orders QUALIFY count(order_id) OVER (PARTITION BY batch_date, order_id) = 1
)
WHERE order_ts IS NOT NULL AND total_amount IS NOT NULL AND length(rtrim(currency, ' ')) <= 3
