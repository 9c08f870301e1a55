-- Automatic category from the activity type: INVESTIGATION when the trimmed,
-- lower-cased type contains 'investigation', else BASELINE; null stays null.
SELECT row_id, activity_type,
    CASE
        WHEN activity_type IS NULL THEN NULL
        WHEN contains(lower(regexp_replace(activity_type,
            '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'investigation')
            THEN 'INVESTIGATION'
        ELSE 'BASELINE'
    END AS row_category_auto
FROM activity_rows
