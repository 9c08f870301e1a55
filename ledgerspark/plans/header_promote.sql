-- Per sheet with a header: its first header row and the sanitised, unique names.
WITH grid AS (
    SELECT * FROM sheet_cells
),
labels AS (
    SELECT workbook_id, sheet_idx, row_idx,
           trim(cells[1], ' ' || chr(9) || chr(13) || chr(10)) AS k,
           trim(cells[2], ' ' || chr(9) || chr(13) || chr(10)) AS v
    FROM grid
),
study AS (
    SELECT workbook_id, sheet_idx, nullif(v, '') AS study FROM (
        SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet_idx ORDER BY row_idx) AS rk
        FROM labels WHERE k = 'Study') WHERE rk = 1
),
cpms AS (
    SELECT workbook_id, sheet_idx, nullif(v, '') AS cpms_id FROM (
        SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet_idx ORDER BY row_idx) AS rk
        FROM labels WHERE k = 'Study Id') WHERE rk = 1
),
headers AS (
    SELECT workbook_id, sheet_idx, row_idx AS header_row, cells AS header FROM (
        SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet_idx ORDER BY row_idx) AS rk
        FROM grid
        WHERE list_contains(cells, 'Activity') AND list_contains(cells, 'Activity Type')
          AND list_contains(cells, 'Department')) WHERE rk = 1
),
sanitised AS (
    SELECT workbook_id, sheet_idx, header_row,
        list_transform(header, lambda x:
            CASE WHEN x IS NULL THEN 'NA.'
                 WHEN regexp_matches(regexp_replace(x, '[^\p{L}\p{Nd}._]', '.', 'g'), '^\p{L}')
                   OR (starts_with(regexp_replace(x, '[^\p{L}\p{Nd}._]', '.', 'g'), '.')
                       AND NOT regexp_matches(regexp_replace(x, '[^\p{L}\p{Nd}._]', '.', 'g'), '^[.][0-9]'))
                   THEN regexp_replace(x, '[^\p{L}\p{Nd}._]', '.', 'g')
                 ELSE 'X' || regexp_replace(x, '[^\p{L}\p{Nd}._]', '.', 'g')
            END) AS raw_names
    FROM headers
),
named AS (
    SELECT workbook_id, sheet_idx, header_row,
        list_transform(raw_names, lambda x, i:
            CASE WHEN len(list_filter(raw_names[1:i - 1], lambda y: y = x)) > 0
                 THEN x || '.' || CAST(len(list_filter(raw_names[1:i - 1], lambda y: y = x)) AS VARCHAR)
                 ELSE x END) AS names
    FROM sanitised
),
layout AS (
    SELECT *,
        nullif(list_position(names, 'Activity.Cost'), 0) AS cost_pos,
        nullif(list_position(names, 'Total.Activity.Cost'), 0) AS total_pos,
        nullif(list_position(names, 'Activity'), 0) AS activity_pos,
        nullif(list_position(names, 'Activity.Type'), 0) AS type_pos,
        nullif(list_position(names, 'Department'), 0) AS department_pos,
        nullif(list_position(names, 'Staff.Role'), 0) AS role_pos
    FROM named
)
SELECT workbook_id, sheet_idx, CAST(header_row AS INTEGER) AS header_row, names
FROM layout
