-- uses: distinct_purchases
SELECT date_trunc('hour', purchase_time) AS hour_start, currency, count(*) AS purchases, sum(cents) / 100 AS revenue
FROM distinct_purchases
GROUP BY ALL
