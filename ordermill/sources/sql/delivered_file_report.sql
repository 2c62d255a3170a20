-- This holds for files that are neither all blank nor wrongly quoted.
SELECT feed, file_name, batch_date, count(*) - 1 AS data_lines, CASE
    WHEN NOT list_has_all(names, wanted) THEN 'its header lacks '
        || array_to_string(list_filter(wanted, lambda name: name NOT IN names), ', ')
    WHEN width > len(names) THEN 'a line has more fields than the header' END AS problem
FROM csv_lines JOIN feed_columns USING (feed) GROUP BY ALL
UNION ALL
SELECT 'orders', file_name, batch_date, count(*),
    'malformed lines: ' || nullif(count(*) FILTER (malformed), 0)
FROM order_lines GROUP BY ALL
