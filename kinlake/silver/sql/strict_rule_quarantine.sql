WITH broken AS (
    SELECT 'user_purchases' AS table_name, concat_ws(',',
        if(isfinite(amount) AND amount >= 0, NULL, 'amount'),
        if(currency IN ('EUR', 'USD', 'GBP'), NULL, 'currency')) AS rules
    FROM user_purchases
    UNION ALL
    SELECT 'activities', concat_ws(',',
        if(activity_type IN ('event', 'meeting', 'training'), NULL, 'activity_type'),
        if(status IN ('planned', 'ongoing', 'done'), NULL, 'status'))
    FROM activities
    UNION ALL
    SELECT 'notification_states', if(status IN ('read', 'unread'), '', 'status') FROM notification_states
)
SELECT table_name, if(rules = '', 'ok', rules) AS verdict, count(*) AS row_count FROM broken GROUP BY ALL
