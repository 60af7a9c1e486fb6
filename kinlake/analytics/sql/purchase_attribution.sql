-- uses: dated_purchases
WITH numbered AS (SELECT *, row_number() OVER () AS line FROM dated_purchases),
clicks AS (FROM user_notifications WHERE state = 'CLICKED' AND notification_id <> '' AND content <> '')
SELECT p.user_id, purchase_id, purchase_time, amount, notification_id, content, notification_time
FROM numbered p
LEFT JOIN clicks n
    ON n.user_id = p.user_id AND notification_time BETWEEN purchase_time - INTERVAL 168 HOUR AND purchase_time
QUALIFY row_number() OVER (PARTITION BY line ORDER BY notification_time DESC, notification_id, content) = 1
