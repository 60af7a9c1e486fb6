-- What the churn model returns, apart from its probability.
-- uses: dated_events
SELECT user_id, NOT bool_or(date - DATE '2024-01-17' BETWEEN 0 AND 13) AS churned
FROM dated_events
GROUP BY user_id
HAVING bool_or(date - DATE '2024-01-17' BETWEEN -28 AND -1)
