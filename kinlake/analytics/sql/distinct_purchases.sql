-- uses: dated_purchases
SELECT DISTINCT ON (user_id, purchase_id) * FROM dated_purchases ORDER BY purchase_time, amount, currency
