-- Per study, total income with every activity under 'ALLOC_2025_V1' and under
-- 'ALLOC_2026_V2', and the change between them.
WITH versions AS (SELECT * FROM (VALUES ('ALLOC_2025_V1'), ('ALLOC_2026_V2')) t(r)),
activity_rows AS (
    SELECT a.* REPLACE (v.r AS ruleset_id) FROM main.activity_rows a, versions v
),
plan AS (
    SELECT p.*, x.study_id
    FROM ({{posting_plan}}) p
    JOIN (SELECT DISTINCT row_id, study_id FROM main.activity_rows) x ON x.row_id = p.row_id
),
totals AS (
    SELECT study_id,
        coalesce(sum(posting_amount) FILTER (WHERE ruleset_id = 'ALLOC_2025_V1'), 0.0) AS total_from,
        coalesce(sum(posting_amount) FILTER (WHERE ruleset_id = 'ALLOC_2026_V2'), 0.0) AS total_to
    FROM plan GROUP BY study_id
)
SELECT s.study_id, coalesce(t.total_from, 0.0) AS total_from, coalesce(t.total_to, 0.0) AS total_to,
    coalesce(t.total_to, 0.0) - coalesce(t.total_from, 0.0) AS delta
FROM (SELECT DISTINCT study_id FROM main.activity_rows) s LEFT JOIN totals t USING (study_id)
