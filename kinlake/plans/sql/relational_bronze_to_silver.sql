-- uses: extract_relational_to_bronze, relational_rows
SELECT b.table_name, row_count AS bronze_rows, count(is_kept) AS silver_rows, row_count - count(is_kept) AS dropped_rows
FROM extract_relational_to_bronze b
LEFT JOIN relational_rows r ON r.table_name = b.table_name AND run_date = '2024-01-30' AND is_kept
GROUP BY b.table_name, row_count
