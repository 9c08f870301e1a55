-- Rows from each sheet's first header on, numbered by the header rows at or above.
WITH marked AS (
    SELECT workbook_id, sheet_idx, row_idx,
        list_contains(cells, 'Activity') AND list_contains(cells, 'Activity Type')
            AND list_contains(cells, 'Department') AS is_header
    FROM sheet_cells
),
firsts AS (
    SELECT workbook_id, sheet_idx, min(row_idx) AS header_row FROM marked WHERE is_header GROUP BY ALL
),
kept AS (
    SELECT m.*, f.header_row FROM marked m JOIN firsts f USING (workbook_id, sheet_idx)
    WHERE m.row_idx >= f.header_row
)
SELECT workbook_id, sheet_idx, row_idx,
    CAST(sum(CAST(is_header AS INTEGER)) OVER (PARTITION BY workbook_id, sheet_idx ORDER BY row_idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS section,
    is_header
FROM kept
WHERE (workbook_id, sheet_idx) IN (
    SELECT workbook_id, sheet_idx FROM kept GROUP BY ALL HAVING max(row_idx) > min(header_row))
