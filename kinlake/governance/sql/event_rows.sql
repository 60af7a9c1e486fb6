-- The raw rows of the four event tables in one shape; "cells" holds all of a row's values as text.
SELECT 'group_messages' AS table_name, user_id, message_id AS record_id, created_at AS moment,
    [group_id, message_id, user_id, content] AS texts, texts || [created_at::VARCHAR] AS cells
FROM group_messages
UNION ALL
SELECT 'user_notifications', user_id, notification_id, notification_time,
    [user_id, notification_id, content, state] AS texts, texts || [notification_time::VARCHAR, modified_at::VARCHAR]
FROM user_notifications
UNION ALL
SELECT 'user_purchases', user_id, purchase_id, purchase_time,
    [user_id, purchase_id, product_type, currency] AS texts, texts || [purchase_time::VARCHAR, (amount + 0)::VARCHAR]
FROM user_purchases
UNION ALL
SELECT 'user_session_events', user_id, session_id, event_time,
    [user_id, session_id, event_type] AS texts, texts || [event_time::VARCHAR]
FROM user_session_events
