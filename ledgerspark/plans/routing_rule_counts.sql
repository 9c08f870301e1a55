-- Routing rules per ruleset and scenario.
SELECT ruleset_id, scenario_id, count(*) AS n
FROM routing_rules GROUP BY ALL ORDER BY ALL
