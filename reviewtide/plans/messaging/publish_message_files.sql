SELECT file_path, text IS NOT NULL AS published, text AS message_text, strlen(text) AS payload_bytes
FROM (
    SELECT file_path, replace(replace(try(decode(file_bytes)), E'\r\n', E'\n'), E'\r', E'\n') AS text
    FROM message_files
)
