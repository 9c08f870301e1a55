-- Latest upload per exact base name (latest time, then greatest upload id), with
-- the number of distinct uploads of that name.
WITH u AS (SELECT DISTINCT * FROM workbook_uploads),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY base_name ORDER BY uploaded_at DESC, upload_id DESC) AS rk,
           count(DISTINCT upload_id) OVER (PARTITION BY base_name) AS uploads
    FROM u
)
SELECT base_name, upload_id, workbook_id, uploaded_at, size_bytes, content_sha256, uploads
FROM ranked WHERE rk = 1
