-- Dense 1-based ids of cleaned activities in (workbook, sheet, row) order.
SELECT workbook_id, sheet_idx, row_idx,
    row_number() OVER (ORDER BY workbook_id COLLATE "C", sheet_idx, row_idx) AS row_id
FROM ({{clean_workbooks}})
