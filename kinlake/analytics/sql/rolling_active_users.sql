-- uses: dated_events
WITH active AS (SELECT DISTINCT user_id, date FROM dated_events)
SELECT
    days.date,
    count(DISTINCT user_id) FILTER (active.date = days.date) AS daily_users,
    count(DISTINCT user_id) FILTER (active.date > days.date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT date FROM active) days JOIN active ON active.date BETWEEN days.date - 29 AND days.date
GROUP BY days.date
