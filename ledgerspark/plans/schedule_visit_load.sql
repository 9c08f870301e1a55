-- Scheduled activities per study, target sheet and visit.
SELECT cpms_id, target_sheet, visit_number, count(*) AS activities,
    count(DISTINCT workbook_id) AS workbooks, count(*) FILTER (WHERE department = 'Pharmacy') AS pharmacy
FROM ({{reshape_schedule}})
GROUP BY ALL
