-- uses: id_requests
SELECT request_id, id, first_name, last_name, email
FROM id_requests JOIN app_users USING (id)
WHERE method = 'GET' AND collection = 'users'
