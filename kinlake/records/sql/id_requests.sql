-- The requests whose path is a collection followed by a number.
SELECT request_id, method, split_part(path, '/', 2) AS collection, TRY_CAST(split_part(path, '/', 3) AS BIGINT) AS id
FROM api_requests
WHERE regexp_full_match(path, '/[a-z]+/[0-9]{1,18}')
