-- uses: readable_times, uuid_keys, dated_events
WITH cohorts AS (
    SELECT uuid AS user_id, date_trunc('week', instant)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM app_users u JOIN readable_times ON text = created_at JOIN uuid_keys k ON kind = 'user' AND k.id = u.id
    WHERE instant <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
SELECT cohort_week, ((date - cohort_week) // 7)::INT AS week_number, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN dated_events USING (user_id)
WHERE date >= cohort_week
GROUP BY cohort_week, week_number, cohort_size
