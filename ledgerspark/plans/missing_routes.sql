-- Produced (ruleset, scenario, line type) lines that no routing rule places.
SELECT ruleset_id, scenario_id, posting_line_type_id, count(*) AS lines
FROM ({{posting_plan}})
WHERE destination_bucket IS NULL
GROUP BY ALL
