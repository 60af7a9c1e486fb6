-- uses: extract_relational_to_bronze, extract_events_to_bronze, export_graph_nodes
SELECT table_name, row_count FROM extract_relational_to_bronze
UNION ALL SELECT table_name, row_count FROM extract_events_to_bronze
UNION ALL SELECT 'graph_nodes', count(*) FROM export_graph_nodes
