SELECT * REPLACE (nullif(currency, '') AS currency)
FROM user_purchases
WHERE user_id <> '' AND purchase_id <> '' AND product_type <> '' AND isfinite(amount)
