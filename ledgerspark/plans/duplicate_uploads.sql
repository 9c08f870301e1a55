-- Content hashes carried by two or more distinct uploads, with the earliest upload.
WITH u AS (SELECT DISTINCT * FROM workbook_uploads),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY content_sha256 ORDER BY uploaded_at, upload_id) AS rk
    FROM u
),
agg AS (
    SELECT content_sha256, count(DISTINCT upload_id) AS uploads, count(DISTINCT workbook_id) AS workbooks
    FROM u GROUP BY content_sha256
)
SELECT a.content_sha256, a.uploads, a.workbooks, r.upload_id AS first_upload_id,
       r.uploaded_at AS first_uploaded_at
FROM agg a JOIN ranked r ON r.content_sha256 = a.content_sha256 AND r.rk = 1
WHERE a.uploads >= 2
