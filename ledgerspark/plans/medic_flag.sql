-- Medic flag: the role, trimmed of Unicode white space, is exactly 'Medical Staff'.
SELECT row_id, staff_role,
    regexp_replace(staff_role, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
        = 'Medical Staff' AS is_medic
FROM activity_rows
