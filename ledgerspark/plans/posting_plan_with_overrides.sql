-- The posting plan of the activities after each takes its latest override's tag.
WITH latest AS ({{latest_tag_overrides}}),
activity_rows AS (
    SELECT r.* REPLACE (CASE WHEN l.row_id IS NOT NULL THEN l.calc_tag ELSE r.calc_tag END AS calc_tag)
    FROM main.activity_rows r LEFT JOIN latest l ON l.row_id = r.row_id
)
SELECT * FROM ({{posting_plan}})
