-- Trimmed tag (blank as null) overriding the automatic category.
WITH c AS (
    SELECT row_id,
        nullif(regexp_replace(calc_tag, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS calc_tag,
        CASE
            WHEN activity_type IS NULL THEN NULL
            WHEN contains(lower(regexp_replace(activity_type,
                '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'investigation')
                THEN 'INVESTIGATION'
            ELSE 'BASELINE'
        END AS row_category_auto
    FROM activity_rows
)
SELECT row_id, calc_tag, row_category_auto, coalesce(calc_tag, row_category_auto) AS row_category FROM c
