-- Standard visit numbers beside sanitised visit names of sheets without a block error.
SELECT workbook_id, sheet_idx, CAST(p AS INTEGER) AS visit_idx, printf('VISIT - %03d', p) AS visit_number,
    visit_names[p] AS visit_name
FROM ({{visit_block}}), range(1, len(visit_names) + 1) AS t(p)
WHERE error IS NULL
