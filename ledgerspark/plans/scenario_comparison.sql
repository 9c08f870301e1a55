-- Per study and each of the eight scenarios: lines, total and provider amounts when
-- every activity is posted under that scenario.
WITH scen AS (SELECT * FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E'), ('F'), ('G'), ('H')) t(s)),
activity_rows AS (
    SELECT a.* REPLACE (s.s AS scenario_id), a.study_id AS _study
    FROM main.activity_rows a, scen s
),
plan AS (
    SELECT p.*, x.study_id
    FROM ({{posting_plan}}) p
    JOIN (SELECT DISTINCT row_id, study_id FROM main.activity_rows) x ON x.row_id = p.row_id
),
per AS (
    SELECT study_id, scenario_id, count(*) AS lines, sum(posting_amount) AS total_amount,
        sum(posting_amount) FILTER (WHERE destination_bucket = 'DEST_PROVIDER') AS provider_amount
    FROM plan GROUP BY ALL
),
grid AS (SELECT DISTINCT a.study_id, s.s AS scenario_id FROM main.activity_rows a, scen s)
SELECT g.study_id, g.scenario_id, coalesce(p.lines, 0) AS lines, p.total_amount, p.provider_amount
FROM grid g LEFT JOIN per p USING (study_id, scenario_id)
