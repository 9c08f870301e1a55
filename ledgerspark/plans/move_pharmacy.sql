-- Target sheet after pharmacy-department rows of unprotected targets move to Pharmacy.
WITH acts AS ({{clean_workbooks}}),
blocks AS ({{visit_block}}),
names AS (SELECT DISTINCT workbook_id, sheet_idx, sheet_name FROM sheet_cells),
ua_books AS (
    SELECT DISTINCT b.workbook_id
    FROM blocks b JOIN names n ON n.workbook_id = b.workbook_id AND n.sheet_idx = b.sheet_idx
    WHERE b.error IS NULL
      AND trim(n.sheet_name, ' ' || chr(9) || chr(13) || chr(10)) = 'Unscheduled Activities'
),
moved AS (
    SELECT a.*,
        trim(a.sheet_name, ' ' || chr(9) || chr(13) || chr(10)) AS trimmed,
        a.workbook_id NOT IN (SELECT workbook_id FROM ua_books)
          AND a.flag = 'Unscheduled / Itemised Activities'
          AND trim(a.sheet_name, ' ' || chr(9) || chr(13) || chr(10))
              NOT IN ('Setup & Closedown', 'Pharmacy', 'Unscheduled Activities') AS to_ua
    FROM acts a
),
targeted AS (
    SELECT *,
        CASE
            WHEN to_ua THEN 'Unscheduled Activities'
            WHEN department = 'Pharmacy'
                 AND trimmed NOT IN ('Setup & Closedown', 'Pharmacy', 'Unscheduled Activities')
                THEN 'Pharmacy'
            ELSE trimmed
        END AS target_sheet
    FROM moved
),
counted AS (
    SELECT *,
        CASE WHEN target_sheet IN ('Unscheduled Activities', 'Setup & Closedown')
             THEN [1.0] ELSE visit_counts END AS counts
    FROM targeted
)
SELECT workbook_id, sheet_idx, row_idx, sheet_name, target_sheet,
    NOT to_ua AND coalesce(department = 'Pharmacy', false)
        AND trimmed NOT IN ('Setup & Closedown', 'Pharmacy', 'Unscheduled Activities') AS moved
FROM targeted
