-- uses: session_days
SELECT s.date, count(*) AS peak_sessions, moment AS peak_time
FROM (SELECT DISTINCT opens AS moment FROM session_days) JOIN session_days s ON opens <= moment AND moment < closes
GROUP BY s.date, moment
QUALIFY row_number() OVER (PARTITION BY s.date ORDER BY peak_sessions DESC, moment) = 1
