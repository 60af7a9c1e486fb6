-- The fields of the posted objects, each decoded as every type that it fits. Of a repeated field the last counts.
-- uses: posted_objects, readable_times
WITH fields AS (
    SELECT DISTINCT ON (request_id, field.key) request_id, field.key AS name, field.type, field.value
    FROM posted_objects, json_each(body) AS field
    ORDER BY field.id DESC
),
decoded AS (SELECT *, if(type = 'VARCHAR', value ->> '$', NULL) AS as_text FROM fields)
SELECT
    request_id,
    name,
    type,
    value,
    as_text,
    if(type IN ('BIGINT', 'UBIGINT'), TRY_CAST(value AS BIGINT), NULL) AS as_integer,
    if(type = 'BOOLEAN', TRY_CAST(value AS BOOLEAN), NULL) AS as_boolean,
    if(regexp_full_match(as_text, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), lower(as_text), NULL) AS as_uuid,
    if(
        regexp_full_match(as_text, '[A-Za-z0-9_%+''-]+(\.[A-Za-z0-9_%+''-]+)*@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}'),
        as_text, NULL
    ) AS as_email,
    instant AS as_time
FROM decoded LEFT JOIN readable_times ON text = as_text
