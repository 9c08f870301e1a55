-- Kept activity rows with their flag, sheet and study.
SELECT workbook_id, sheet_idx, row_idx, flag, sheet_name, study_name, cpms_id FROM ({{clean_workbooks}})
