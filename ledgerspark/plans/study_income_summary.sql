-- Income per study and receiving entity under each ruleset and scenario.
WITH studies AS (SELECT DISTINCT row_id, study_id FROM activity_rows)
SELECT s.study_id, p.ruleset_id, p.scenario_id, p.destination_entity,
    count(DISTINCT p.row_id) AS activities, count(*) AS lines, sum(p.posting_amount) AS total_amount
FROM ({{posting_plan}}) p JOIN studies s ON s.row_id = p.row_id
GROUP BY ALL
