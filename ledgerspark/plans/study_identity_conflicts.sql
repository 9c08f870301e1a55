-- Study ids whose sheets name the study in two or more ways.
WITH meta AS ({{sheet_metadata}})
SELECT cpms_id, list_sort(list_distinct(list(study))) AS names,
    count(*) AS sheets, count(DISTINCT workbook_id) AS workbooks
FROM meta WHERE cpms_id IS NOT NULL
GROUP BY cpms_id
HAVING count(DISTINCT study) >= 2
