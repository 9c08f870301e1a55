-- Activities with the latest override's tag (even null or blank) where one exists,
-- and the category that tag gives.
WITH latest AS ({{latest_tag_overrides}}),
tagged AS (
    SELECT r.row_id, r.activity_type,
        l.row_id IS NOT NULL AS overridden,
        CASE WHEN l.row_id IS NOT NULL THEN l.calc_tag ELSE r.calc_tag END AS calc_tag
    FROM activity_rows r LEFT JOIN latest l ON l.row_id = r.row_id
)
SELECT row_id, calc_tag,
    coalesce(
        nullif(regexp_replace(calc_tag, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
        CASE
            WHEN activity_type IS NULL THEN NULL
            WHEN contains(lower(regexp_replace(activity_type,
                '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'investigation')
                THEN 'INVESTIGATION'
            ELSE 'BASELINE'
        END) AS row_category,
    overridden
FROM tagged
