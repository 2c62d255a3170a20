SELECT batch_date, column_name, value AS raw_value, length(code) > width AS too_long,
    IF(length(code) > width, NULL, rpad(code, width, ' ')) AS stored_as, count(*) AS row_count
FROM (SELECT *, rtrim(value, ' ') AS code FROM feed_cells WHERE value <> '')
JOIN (VALUES ('country_code', 2), ('currency', 3)) AS widths (column_name, width)
    USING (column_name)
WHERE length(code) <> width
GROUP BY ALL
