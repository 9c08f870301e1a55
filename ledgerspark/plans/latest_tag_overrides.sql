-- Current tag per activity row: latest set_at, ties to the greatest tag (null lowest).
WITH d AS (SELECT DISTINCT row_id, calc_tag, set_at FROM tag_overrides),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY set_at DESC, calc_tag DESC NULLS LAST) AS rk,
           count(*) OVER (PARTITION BY row_id) AS changes
    FROM d
)
SELECT row_id, calc_tag, set_at, changes FROM ranked WHERE rk = 1
