-- Receiving entity and cost code of every routed line.
SELECT row_id, posting_line_type_id, destination_bucket, destination_entity, cost_code
FROM ({{posting_plan}})
