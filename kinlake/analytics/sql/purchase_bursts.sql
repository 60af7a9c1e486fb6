-- uses: distinct_purchases
WITH gaps AS (
    SELECT *, purchase_time - lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time) AS gap
    FROM distinct_purchases
),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER (PARTITION BY user_id ORDER BY purchase_time) AS run
    FROM gaps
)
SELECT user_id, min(purchase_time) AS first_time, max(purchase_time) AS last_time, count(*) AS purchases,
    sum(cents) / 100 AS total_amount
FROM runs
GROUP BY user_id, run
HAVING count(*) >= 5
