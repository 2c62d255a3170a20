-- The data lines of the readable CSV files, with their values in the order of the feed's columns.
SELECT feed, batch_date,
    list_transform(wanted, lambda name: nullif(cells[list_position(names, name)], '')) AS v
FROM csv_lines JOIN feed_columns USING (feed)
WHERE is_data AND width = len(names) AND list_has_all(names, wanted)
