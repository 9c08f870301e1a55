-- One row per activity and visit position with its parsed count.
SELECT workbook_id, sheet_idx, row_idx, CAST(p AS INTEGER) AS visit_idx, visit_counts[p] AS count
FROM ({{clean_workbooks}}), range(1, len(visit_counts) + 1) AS t(p)
