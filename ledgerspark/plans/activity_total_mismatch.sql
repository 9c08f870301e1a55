-- Activities whose stated total differs from unit cost times counted visits by more
-- than half a penny.
WITH a AS ({{clean_workbooks}}),
n AS (
    SELECT workbook_id, sheet_idx, row_idx,
        CASE WHEN regexp_full_match(trim(activity_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(activity_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS unit,
        CASE WHEN regexp_full_match(trim(total_activity_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(total_activity_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS total,
        CASE WHEN list_bool_or(list_transform(visit_counts, lambda x: x IS NULL)) THEN NULL
             ELSE list_sum(visit_counts) END AS occurrences
    FROM a
)
SELECT workbook_id, sheet_idx, row_idx, unit, occurrences, total, unit * occurrences AS expected
FROM n
WHERE unit IS NOT NULL AND total IS NOT NULL AND occurrences IS NOT NULL
  AND abs(total - unit * occurrences) > 0.005
