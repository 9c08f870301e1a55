-- Visit cost store after every accepted batch replaced it whole, in batch_id order:
-- the rows of the accepted batch with the greatest batch_id.
WITH bad AS (
    SELECT DISTINCT batch_id FROM cost_batches
    WHERE cpms_id IS NULL OR visit_number IS NULL OR study_arm IS NULL OR ict_cost IS NULL
)
SELECT cpms_id, study, visit_number, study_arm, visit_name, ict_cost
FROM cost_batches
WHERE batch_id = (SELECT max(batch_id) FROM cost_batches WHERE batch_id NOT IN (SELECT batch_id FROM bad))
