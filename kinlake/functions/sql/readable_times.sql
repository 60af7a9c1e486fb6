-- Every time text of the sources that holds a real ISO time, with its instant. Expects a session in UTC.
SELECT text, TRY_CAST(text AS TIMESTAMPTZ) AS instant
FROM (
    SELECT created_at AS text FROM app_users
    UNION SELECT created_at FROM app_groups
    UNION SELECT scheduled_at FROM activities
    UNION SELECT value ->> '$' FROM api_requests, json_each(if(json_valid(body), body, NULL)) WHERE key = 'created_at'
)
WHERE regexp_full_match(
        text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?'
    )
    AND text NOT LIKE '0000%'
    AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
