-- Plan lines and amounts per ruleset, scenario, bucket and receiving entity.
SELECT ruleset_id, scenario_id, destination_bucket, destination_entity,
    count(*) AS lines,
    count(*) FILTER (WHERE posting_amount IS NULL) AS null_amount_lines,
    sum(posting_amount) AS total_amount
FROM ({{posting_plan}})
GROUP BY ALL
