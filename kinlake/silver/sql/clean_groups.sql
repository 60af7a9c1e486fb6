-- uses: readable_times
SELECT id, name, nullif(description, '') AS description, instant AS created_at, updated_at
FROM app_groups JOIN readable_times ON text = created_at
WHERE id IN (SELECT min(id) FROM app_groups WHERE name <> '' GROUP BY name)
    AND instant <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
