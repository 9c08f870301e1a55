-- Distribution rules per ruleset, scenario and category.
SELECT ruleset_id, scenario_id, row_category, count(*) AS n
FROM dist_rules GROUP BY ALL ORDER BY ALL
