-- uses: clean_group_messages
SELECT *, created_at::DATE AS date FROM clean_group_messages WHERE created_at IS NOT NULL
