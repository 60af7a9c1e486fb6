-- uses: dated_purchases
WITH levels AS (
    SELECT 'product' AS level, strftime(date, '%Y-%m') AS month, * FROM dated_purchases
    UNION ALL SELECT 'month', strftime(date, '%Y-%m'), * REPLACE ('*' AS product_type) FROM dated_purchases
    UNION ALL SELECT 'currency', '*', * REPLACE ('*' AS product_type) FROM dated_purchases
)
SELECT level, currency, month, product_type, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    sum(greatest(cents, 0)) / 100 AS gross, sum(greatest(-cents, 0)) / 100 AS refunds, sum(cents) / 100 AS net
FROM levels
GROUP BY ALL
