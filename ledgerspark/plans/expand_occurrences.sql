-- Partial-participant and itemised activities, one priced row per occurrence.
WITH acts AS ({{clean_workbooks}}),
blocks AS ({{visit_block}}),
meta AS (
    SELECT DISTINCT workbook_id, sheet_idx, study_name AS study, cpms_id FROM acts
),
sheet_meta AS ({{sheet_metadata}}),
headers AS (
    SELECT workbook_id, sheet_idx, min(row_idx) AS header_row
    FROM sheet_cells
    WHERE list_contains(cells, 'Activity') AND list_contains(cells, 'Activity Type')
      AND list_contains(cells, 'Department')
    GROUP BY ALL
),
totals AS (
    SELECT g.workbook_id, g.sheet_idx, g.sheet_name, g.cells, b.cost_pos, b.visit_names,
        row_number() OVER (PARTITION BY g.workbook_id, g.sheet_idx ORDER BY g.row_idx) AS rk
    FROM sheet_cells g
    JOIN blocks b ON b.workbook_id = g.workbook_id AND b.sheet_idx = g.sheet_idx AND b.error IS NULL
    JOIN headers h ON h.workbook_id = g.workbook_id AND h.sheet_idx = g.sheet_idx
    WHERE g.row_idx > h.header_row AND contains(g.cells[b.cost_pos], 'Including MFF')
),
mff AS (
    SELECT t.workbook_id, t.sheet_idx, m.cpms_id, m.study,
        'VISIT - ' || printf('%03d', p) AS visit_number,
        t.sheet_name AS study_arm, t.visit_names[p] AS visit_name,
        CASE WHEN regexp_full_match(trim(t.cells[t.cost_pos + p], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(t.cells[t.cost_pos + p], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        END AS ict_cost
    FROM totals t
    JOIN sheet_meta m ON m.workbook_id = t.workbook_id AND m.sheet_idx = t.sheet_idx,
    range(1, len(t.visit_names) + 1) AS r(p)
    WHERE t.rk = 1
),
flagged AS (
    SELECT a.*, b.visit_names,
        CASE WHEN a.flag = 'Scheduled / Some Participants' THEN 'SSP' ELSE 'UA' END AS study_arm,
        list_transform(a.visit_counts, lambda x: coalesce(x, 0.0)) AS zeroed,
        round_even(CASE WHEN list_sum(a.visit_counts) IS NULL OR list_has_any(list_transform(a.visit_counts, lambda x: x IS NULL), [true])
                             OR list_sum(a.visit_counts) = 0 THEN 1.0
                        ELSE list_sum(a.visit_counts) END, 0) AS divisor,
        CASE WHEN regexp_full_match(trim(a.total_activity_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(a.total_activity_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
        END AS total
    FROM acts a JOIN blocks b ON b.workbook_id = a.workbook_id AND b.sheet_idx = a.sheet_idx
    WHERE a.flag IN ('Scheduled / Some Participants', 'Unscheduled / Itemised Activities')
),
forced AS (
    SELECT *,
        CASE WHEN list_sum(zeroed) = 0 THEN list_concat([1.0], zeroed[2:]) ELSE zeroed END AS counts
    FROM flagged
),
expanded AS (
    SELECT f.workbook_id, f.sheet_idx, f.row_idx, f.cpms_id, f.study_name AS study,
        'VISIT - ' || printf('%03d', p) AS visit_number,
        f.study_arm, f.visit_names[p] AS visit_name,
        CASE WHEN f.divisor <> 0 THEN f.total / f.divisor END AS ict_cost
    FROM forced f, range(1, len(f.counts) + 1) AS r(p), range(0, CAST(floor(greatest(f.counts[p], 0)) AS BIGINT)) AS c(k)
    WHERE f.counts[p] > 0
)
SELECT workbook_id, sheet_idx, row_idx, cpms_id, study, visit_number, study_arm, visit_name, ict_cost FROM expanded
