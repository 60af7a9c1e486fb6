-- uses: session_bounds
SELECT *, session_start::DATE AS session_date FROM session_bounds WHERE duration IS NOT NULL
