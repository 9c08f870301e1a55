-- Visit cost store after every batch is upserted in batch_id order, starting empty:
-- a batch with a null required field is skipped, otherwise stored rows of the keys
-- it holds are deleted and its rows appended. A row survives when no later
-- accepted batch holds its key.
WITH bad AS (
    SELECT DISTINCT batch_id FROM cost_batches
    WHERE cpms_id IS NULL OR visit_number IS NULL OR study_arm IS NULL OR ict_cost IS NULL
),
good AS (
    SELECT * FROM cost_batches WHERE batch_id NOT IN (SELECT batch_id FROM bad)
)
SELECT g.cpms_id, g.study, g.visit_number, g.study_arm, g.visit_name, g.ict_cost
FROM good g
WHERE NOT EXISTS (
    SELECT 1 FROM good later
    WHERE later.batch_id > g.batch_id
      AND later.cpms_id = g.cpms_id
      AND later.visit_number = g.visit_number
      AND later.study_arm = g.study_arm
)
