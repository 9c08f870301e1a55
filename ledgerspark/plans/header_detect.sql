-- Header rows of every sheet, the first of each sheet marked.
SELECT workbook_id, sheet_idx, row_idx,
    row_idx = min(row_idx) OVER (PARTITION BY workbook_id, sheet_idx) AS is_first
FROM sheet_cells
WHERE list_contains(cells, 'Activity') AND list_contains(cells, 'Activity Type')
  AND list_contains(cells, 'Department')
