-- uses: event_tables, event_rows
SELECT
    table_name,
    DATE '2024-01-30' AS ds,
    count(cells) AS row_count,
    coalesce(sum(len(list_filter(cells, lambda cell: coalesce(cell, '') = ''))), 0)::BIGINT AS null_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars,
    min(moment) AS first_time,
    max(moment) AS last_time
FROM event_tables LEFT JOIN event_rows USING (table_name)
GROUP BY table_name
