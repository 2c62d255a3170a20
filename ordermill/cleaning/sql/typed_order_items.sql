-- Every raw item row, as sent and as read.
SELECT batch_date, order_id, line_no, raw.sku AS raw_sku, raw.quantity AS raw_quantity,
    raw.unit_price AS raw_price, raw.category AS raw_category,
    nullif(raw.sku, '') AS sku,
    CASE WHEN regexp_full_match(units, '[+-]?\d+') THEN TRY_CAST(units AS INTEGER) END AS quantity,
    TRY_CAST(TRY_CAST(price AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) AS unit_price,
    nullif(raw.category, '') AS category,
    coalesce(TRY_CAST(units AS DOUBLE) > 0, true)
        AND coalesce(TRY_CAST(price AS DOUBLE) > 0, true) AS passes
FROM (
    SELECT *, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS number,
        regexp_extract(trim(quantity, ' '), number) AS units,
        regexp_extract(trim(unit_price, ' '), number) AS price
    FROM raw_order_items
) AS raw
