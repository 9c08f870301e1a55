-- Sheets read as tables: the lowest row names the columns (spaces as '.'), and
-- every non-null cell of a later row under a named position becomes one row.
WITH heads AS (
    SELECT workbook_id, sheet_idx, row_idx AS head_row,
        list_transform(cells, lambda x: replace(x, ' ', '.')) AS names
    FROM (SELECT *, row_number() OVER (PARTITION BY workbook_id, sheet_idx ORDER BY row_idx) AS rk FROM sheet_cells)
    WHERE rk = 1
)
SELECT g.workbook_id, g.sheet_idx, g.row_idx, CAST(p AS INTEGER) AS column_pos,
    h.names[p] AS column_name, g.cells[p] AS cell_value
FROM sheet_cells g JOIN heads h USING (workbook_id, sheet_idx), range(1, len(g.cells) + 1) AS t(p)
WHERE g.row_idx > h.head_row AND g.cells[p] IS NOT NULL AND p <= len(h.names) AND h.names[p] IS NOT NULL
