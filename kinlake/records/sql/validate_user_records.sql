-- uses: posted_objects, posted_fields
WITH records AS (
    SELECT
        request_id,
        max(as_text) FILTER (name = 'firstName') AS first_name,
        max(as_text) FILTER (name = 'lastName') AS last_name,
        max(as_email) FILTER (name = 'email') AS email,
        if(body IS NULL, ['body'], list_filter([
            if(email IS NULL, 'email', NULL),
            max(name) FILTER (name = 'firstName' AND type NOT IN ('VARCHAR', 'NULL')),
            max(name) FILTER (name = 'lastName' AND type NOT IN ('VARCHAR', 'NULL')),
            if(count(as_text) FILTER (name = 'password') = 0, 'password', NULL)
        ], lambda error: error IS NOT NULL)) AS errors
    FROM posted_objects LEFT JOIN posted_fields USING (request_id)
    WHERE path = '/users'
    GROUP BY request_id, body
)
SELECT r.request_id, r.errors = [] AS is_valid, r.errors, valid.* EXCLUDE (request_id, errors)
FROM records r LEFT JOIN records valid ON valid.request_id = r.request_id AND valid.errors = []
