-- After all runs: per uploaded workbook, its first upload, whether the grid holds it,
-- and how many schedule rows it gave.
WITH u AS (SELECT DISTINCT upload_id, workbook_id, uploaded_at FROM workbook_uploads),
firsts AS (
    SELECT workbook_id, upload_id AS first_upload_id FROM (
        SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY uploaded_at, upload_id) AS rk FROM u)
    WHERE rk = 1
),
sched AS (SELECT workbook_id, count(*) AS n FROM ({{reshape_schedule}}) GROUP BY workbook_id)
SELECT f.workbook_id, f.first_upload_id,
    CASE WHEN f.workbook_id IN (SELECT workbook_id FROM sheet_cells) THEN 'processed' ELSE 'missing' END AS status,
    coalesce(s.n, 0) AS schedule_rows
FROM firsts f LEFT JOIN sched s USING (workbook_id)
