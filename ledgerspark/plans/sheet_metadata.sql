-- Study name and study id per sheet: the trimmed second cell of the first row whose
-- trimmed first cell is 'Study' (resp. 'Study Id'); blank gives null.
WITH labels AS (
    SELECT workbook_id, sheet_idx, row_idx,
           trim(cells[1], ' ' || chr(9) || chr(13) || chr(10)) AS k,
           trim(cells[2], ' ' || chr(9) || chr(13) || chr(10)) AS v
    FROM sheet_cells
),
firsts AS (
    SELECT workbook_id, sheet_idx, k, nullif(v, '') AS v
    FROM (SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet_idx, k ORDER BY row_idx) AS rk
          FROM labels WHERE k IN ('Study', 'Study Id'))
    WHERE rk = 1
),
sheets AS (SELECT DISTINCT workbook_id, sheet_idx FROM sheet_cells)
SELECT s.workbook_id, s.sheet_idx, st.v AS study, ci.v AS cpms_id
FROM sheets s
LEFT JOIN firsts st ON st.workbook_id = s.workbook_id AND st.sheet_idx = s.sheet_idx AND st.k = 'Study'
LEFT JOIN firsts ci ON ci.workbook_id = s.workbook_id AND ci.sheet_idx = s.sheet_idx AND ci.k = 'Study Id'
