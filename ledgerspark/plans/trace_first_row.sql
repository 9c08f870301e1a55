-- Posting lines of the smallest row id whose automatic category is BASELINE.
WITH plan AS ({{posting_plan}}),
first AS (
    SELECT min(row_id) AS row_id FROM (
        SELECT row_id,
            CASE
                WHEN activity_type IS NULL THEN NULL
                WHEN contains(lower(regexp_replace(activity_type,
                    '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'investigation')
                    THEN 'INVESTIGATION'
                ELSE 'BASELINE'
            END AS auto
        FROM activity_rows)
    WHERE auto = 'BASELINE'
)
SELECT row_id, row_category_auto, row_category, posting_line_type_id, posting_amount,
    destination_bucket, destination_entity
FROM plan WHERE row_id = (SELECT row_id FROM first)
