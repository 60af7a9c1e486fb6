SELECT DISTINCT ON (request_id) request_id, path[19:] AS file_name, upload_id IS NOT NULL AS is_found, upload_id,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM api_requests LEFT JOIN file_uploads u ON u.file_name = path[19:] AND uploaded_at <= received_at
WHERE method = 'GET' AND path LIKE '/storage/download/%'
ORDER BY uploaded_at DESC, upload_id DESC
