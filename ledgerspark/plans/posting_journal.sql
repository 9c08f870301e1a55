-- Every activity is posted as it stood at its export and at each later tag; the journal holds
-- what each of these plans adds to the one before, and what it takes back.
WITH given AS MATERIALIZED (SELECT *, count(*) AS copies FROM activity_rows GROUP BY ALL),
moments AS (
    SELECT row_id, exported_at AS entry_at FROM given
    UNION
    SELECT o.row_id, o.set_at FROM tag_overrides o JOIN given g ON g.row_id = o.row_id AND o.set_at > g.exported_at
),
tagged AS (
    SELECT m.row_id, m.entry_at, o.calc_tag AS tag, o.row_id IS NOT NULL AS found,
           row_number() OVER (PARTITION BY m.row_id, m.entry_at ORDER BY o.set_at DESC NULLS LAST, o.calc_tag DESC NULLS LAST) AS rk
    FROM moments m LEFT JOIN tag_overrides o ON o.row_id = m.row_id AND o.set_at <= m.entry_at
),
snapshots AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY t.row_id, t.entry_at) AS snapshot, g.* REPLACE (CASE WHEN t.found THEN t.tag ELSE g.calc_tag END AS calc_tag),
           t.entry_at, lag(t.entry_at) OVER (PARTITION BY t.row_id ORDER BY t.entry_at) IS NULL AS is_first
    FROM tagged t JOIN given g ON g.row_id = t.row_id WHERE t.rk = 1
),
plan AS MATERIALIZED (
    WITH activity_rows AS (SELECT * EXCLUDE (row_id), snapshot AS row_id FROM snapshots)
    SELECT * FROM ({{posting_plan}})
),
entries AS (
    SELECT row_id AS snapshot, posting_line_type_id, destination_bucket, destination_entity, ruleset_id, scenario_id, 'post' AS entry, posting_amount AS amount
    FROM plan JOIN (SELECT snapshot AS row_id, is_first FROM snapshots) USING (row_id)
    WHERE is_first OR (row_id - 1, posting_line_type_id) NOT IN (SELECT (row_id, posting_line_type_id) FROM plan)
    UNION ALL
    SELECT row_id + 1, posting_line_type_id, destination_bucket, destination_entity, ruleset_id, scenario_id, 'reverse', -posting_amount
    FROM plan JOIN (SELECT snapshot - 1 AS row_id FROM snapshots WHERE NOT is_first) USING (row_id)
    WHERE (row_id + 1, posting_line_type_id) NOT IN (SELECT (row_id, posting_line_type_id) FROM plan)
)
SELECT s.row_id, e.ruleset_id, e.scenario_id, e.posting_line_type_id, e.destination_bucket, e.destination_entity, s.entry_at, e.entry, e.amount
FROM entries e JOIN snapshots s USING (snapshot), range(s.copies)
