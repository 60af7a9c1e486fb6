-- uses: session_bounds
SELECT *,
    CASE WHEN duration IS NOT NULL THEN 'complete' WHEN session_end IS NULL THEN 'open' ELSE 'orphan' END AS status
FROM session_bounds
