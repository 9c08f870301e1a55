-- Produced line types with no multipliers, and how many lines they make.
SELECT posting_line_type_id, count(*) AS lines
FROM ({{posting_plan}})
WHERE posting_line_type_id NOT IN (
    SELECT posting_line_type_id FROM amount_map WHERE base_mult IS NOT NULL AND split_mult IS NOT NULL)
GROUP BY ALL
