-- Every POST request, with its body if that is a JSON object. DuckDB's parser would let NaN, Infinity and
-- trailing commas pass, so they are looked for outside the strings.
SELECT request_id, received_at, path,
    CASE
        WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN NULL
        WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL)
    END AS body
FROM api_requests
WHERE method = 'POST'
