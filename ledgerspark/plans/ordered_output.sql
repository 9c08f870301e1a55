-- The plan's published columns numbered in (row_id, line type name) order.
SELECT row_number() OVER (ORDER BY row_id, posting_line_type_id COLLATE "C") AS seq,
    row_id, scenario_id, row_category, posting_line_type_id, posting_amount, destination_bucket, destination_entity
FROM ({{posting_plan}})
