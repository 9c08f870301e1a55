-- Visits, rows, null costs and total cost per study and arm of the visit cost table.
SELECT cpms_id, study_arm, count(DISTINCT visit_number) AS visits, count(*) AS row_count,
    count(*) FILTER (WHERE ict_cost IS NULL) AS null_costs, sum(ict_cost) AS total_cost
FROM ({{visit_cost_table}})
GROUP BY ALL
