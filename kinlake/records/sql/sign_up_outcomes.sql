-- What inserting the sign-ups returns, apart from the generated ids.
-- uses: validate_user_records
SELECT
    request_id,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN email IN (SELECT email FROM app_users) THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY email ORDER BY received_at, request_id) > 1 THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome,
    email
FROM validate_user_records JOIN api_requests USING (request_id)
