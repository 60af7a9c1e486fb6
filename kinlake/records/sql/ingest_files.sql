SELECT file_name, upload_id, uploaded_at, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    count(*) OVER (PARTITION BY file_name) AS uploads
FROM file_uploads
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
