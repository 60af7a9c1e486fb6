-- uses: export_graph_nodes, user_activity_per_day, notif_impact_per_day
SELECT 'app_users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'app_groups', count(*) FROM app_groups
UNION ALL SELECT 'groups_users_user', count(*) FROM groups_users_user
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'notification_states', count(*) FROM notification_states
UNION ALL SELECT 'group_messages', count(*) FROM group_messages
UNION ALL SELECT 'user_notifications', count(*) FROM user_notifications
UNION ALL SELECT 'user_purchases', count(*) FROM user_purchases
UNION ALL SELECT 'user_session_events', count(*) FROM user_session_events
UNION ALL SELECT 'graph_nodes', count(*) FROM export_graph_nodes
UNION ALL SELECT 'gold_user_activity_per_day', count(*) FROM user_activity_per_day
UNION ALL SELECT 'gold_notif_impact_per_day', count(*) FROM notif_impact_per_day
