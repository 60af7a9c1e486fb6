SELECT id, first_name, last_name, email FROM app_users
