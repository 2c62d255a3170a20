-- The lines of both CSV feeds that aren't blank, split into fields, beside their file's header.
SELECT *, first(cells) OVER in_file AS names, row_number() OVER in_file > 1 AS is_data,
    max(len(cells)) OVER (PARTITION BY feed, file_name) AS width
FROM (
    SELECT feed, file_name, file_line, batch_date, list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (
        SELECT *, IF(file_line = min(file_line) OVER (PARTITION BY feed, file_name),
            regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
        FROM (
            SELECT 'customers' AS feed, * FROM customers_csv
            UNION ALL SELECT 'order_items', * FROM order_items_csv
        )
        WHERE trim(line_text, ' ') <> ''
    )
)
WINDOW in_file AS (PARTITION BY feed, file_name ORDER BY file_line)
