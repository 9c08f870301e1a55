-- After the whole stream: the schedule rows of every uploaded workbook.
SELECT * FROM ({{reshape_schedule}})
WHERE workbook_id IN (SELECT workbook_id FROM workbook_uploads)
