-- Posted lines per study, receiving entity and quarter of export in UTC. Rows of one row_id are copies.
WITH acts AS (SELECT row_id, any_value(study_id) AS study_id, any_value(exported_at) AS exported_at FROM activity_rows GROUP BY row_id)
SELECT a.study_id, p.destination_entity,
       CAST(date_trunc('quarter', a.exported_at AT TIME ZONE 'UTC') AS DATE) AS quarter_start,
       count(DISTINCT p.row_id) AS activities, count(*) AS lines, sum(p.posting_amount) AS total_amount
FROM ({{posting_plan}}) p JOIN acts a USING (row_id)
GROUP BY ALL
