-- An amount is rounded to cents as it is printed, halves away from zero.
-- uses: clean_user_purchases
SELECT * REPLACE (coalesce(currency, 'UNKNOWN') AS currency),
    purchase_time::DATE AS date,
    (amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents
FROM clean_user_purchases
WHERE purchase_time IS NOT NULL
