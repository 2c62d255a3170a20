SELECT file_name, file_line, batch_date, line_text,
    file_line = min(file_line) OVER (PARTITION BY file_name) AS first_in_file
FROM order_lines WHERE malformed
