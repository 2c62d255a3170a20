SELECT order_id, line_no, sku, unit_price, median_price
FROM stored_order_items JOIN (
    SELECT sku, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM stored_order_items GROUP BY sku HAVING count(*) >= 5
) USING (sku)
WHERE unit_price >= 10 * median_price OR 10 * unit_price <= median_price
