WITH shapes AS (
    SELECT feed, file_name, names FROM csv_lines WHERE is_data
    UNION ALL SELECT 'orders', file_name, json_keys(line_text) FROM order_lines WHERE NOT malformed
)
SELECT feed, file_name, field_name,
    IF(field_name IN wanted, 'missing', 'unexpected') AS problem, count(*) AS lines_affected
FROM (
    SELECT *, unnest(list_distinct(names || wanted)) AS field_name
    FROM shapes JOIN feed_columns USING (feed)
)
WHERE (field_name IN wanted) <> (field_name IN names) GROUP BY ALL
