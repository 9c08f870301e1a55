-- Rows of cost batches with a null required field, the first such field named.
SELECT
    b.batch_id, b.extracted_at, b.cpms_id, b.visit_number, b.study_arm, b.ict_cost,
    CASE
        WHEN b.cpms_id IS NULL THEN 'cpms_id'
        WHEN b.visit_number IS NULL THEN 'visit_number'
        WHEN b.study_arm IS NULL THEN 'study_arm'
        ELSE 'ict_cost'
    END AS reason,
    (SELECT count(*) FROM cost_batches x WHERE x.batch_id = b.batch_id) AS batch_rows
FROM cost_batches b
WHERE b.cpms_id IS NULL OR b.visit_number IS NULL OR b.study_arm IS NULL OR b.ict_cost IS NULL
