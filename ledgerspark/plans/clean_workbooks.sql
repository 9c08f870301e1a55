-- Cleaned wide activity table of every sound sheet: rows after the first header row,
-- section flags carried down, markers, blank activities and repeated headers dropped,
-- visit cells between the cost anchors parsed as counts.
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
),
sound AS (
    SELECT * FROM layout
    WHERE cost_pos IS NOT NULL AND total_pos IS NOT NULL AND total_pos - cost_pos - 1 > 0
),
body AS (
    SELECT g.workbook_id, g.sheet_idx, g.sheet_name, g.row_idx, g.cells, s.*,
        coalesce(
            last_value(CASE WHEN g.cells[1] IN ('Scheduled / Some Participants',
                                                'Scheduled / All Participants',
                                                'Unscheduled / Itemised Activities')
                            THEN g.cells[1] END IGNORE NULLS)
                OVER (PARTITION BY g.workbook_id, g.sheet_idx ORDER BY g.row_idx
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
            CASE WHEN g.sheet_name = 'Setup & Closedown' THEN 'Setup & Closedown'
                 ELSE 'Scheduled / All Participants' END) AS flag
    FROM grid g
    JOIN sound s ON s.workbook_id = g.workbook_id AND s.sheet_idx = g.sheet_idx
    WHERE g.row_idx > s.header_row
)
SELECT
    b.workbook_id, b.sheet_idx, b.row_idx, b.sheet_name, st.study AS study_name, cp.cpms_id, b.flag,
    b.cells[b.activity_pos] AS activity,
    b.cells[b.type_pos] AS activity_type,
    b.cells[b.department_pos] AS department,
    b.cells[b.role_pos] AS staff_role,
    b.cells[b.cost_pos] AS activity_cost,
    b.cells[b.total_pos] AS total_activity_cost,
    list_transform(range(b.cost_pos + 1, b.total_pos), lambda p:
        CASE
            WHEN b.cells[p] IS NULL OR b.cells[p] = 'N/A' THEN 0.0
            WHEN regexp_full_match(trim(b.cells[p], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(b.cells[p], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        END) AS visit_counts
FROM body b
LEFT JOIN study st ON st.workbook_id = b.workbook_id AND st.sheet_idx = b.sheet_idx
LEFT JOIN cpms cp ON cp.workbook_id = b.workbook_id AND cp.sheet_idx = b.sheet_idx
WHERE b.cells[b.activity_pos] IS NOT NULL
  AND b.cells[b.activity_pos] NOT IN ('Scheduled / Some Participants', 'Scheduled / All Participants',
                                      'Unscheduled / Itemised Activities')
  AND NOT coalesce(b.cells[1] = b.names[1], false)
