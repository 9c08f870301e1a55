-- Section flag of every body row of every sheet with a header.
WITH firsts AS (
    SELECT workbook_id, sheet_idx, min(row_idx) AS header_row FROM sheet_cells
    WHERE list_contains(cells, 'Activity') AND list_contains(cells, 'Activity Type')
      AND list_contains(cells, 'Department')
    GROUP BY ALL
)
SELECT g.workbook_id, g.sheet_idx, g.row_idx,
    coalesce(
        last_value(CASE WHEN g.cells[1] IN ('Scheduled / Some Participants', 'Scheduled / All Participants',
                                            'Unscheduled / Itemised Activities') THEN g.cells[1] END IGNORE NULLS)
            OVER (PARTITION BY g.workbook_id, g.sheet_idx ORDER BY g.row_idx
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        CASE WHEN g.sheet_name = 'Setup & Closedown' THEN 'Setup & Closedown'
             ELSE 'Scheduled / All Participants' END) AS flag
FROM sheet_cells g JOIN firsts f USING (workbook_id, sheet_idx)
WHERE g.row_idx > f.header_row
