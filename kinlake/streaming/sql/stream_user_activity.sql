-- Once everything has arrived, the streamed table equals the batch one.
-- uses: user_activity_per_day
SELECT * FROM user_activity_per_day
