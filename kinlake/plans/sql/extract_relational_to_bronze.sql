-- uses: relational_rows
SELECT t.table_name, DATE '2024-01-30' AS ds, count(run_date) AS row_count,
    coalesce(sum(len(list_filter(optional_cells, lambda cell: coalesce(cell, '') = ''))), 0)::BIGINT AS null_cells
FROM unnest(['app_users', 'app_groups', 'groups_users_user', 'activities', 'notification_states']) t (table_name)
LEFT JOIN relational_rows r ON r.table_name = t.table_name AND run_date = '2024-01-30'
GROUP BY t.table_name
