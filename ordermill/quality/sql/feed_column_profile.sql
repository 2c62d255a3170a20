SELECT table_name, batch_date, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_count,
    count(text) AS distinct_count, max(length(text))::INTEGER AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM (
    SELECT table_name, batch_date, column_name, nullif(value, '') AS text, count(*) AS n
    FROM feed_cells GROUP BY ALL
)
GROUP BY ALL
