-- Per (study, visit, arm), accepted batches whose summed cost differs from that of
-- the previous accepted batch holding the key.
WITH bad AS (
    SELECT DISTINCT batch_id FROM cost_batches
    WHERE cpms_id IS NULL OR visit_number IS NULL OR study_arm IS NULL OR ict_cost IS NULL
),
totals AS (
    SELECT cpms_id, visit_number, study_arm, batch_id, sum(ict_cost) AS total
    FROM cost_batches
    WHERE batch_id NOT IN (SELECT batch_id FROM bad)
    GROUP BY ALL
),
paired AS (
    SELECT t.*, p.batch_id AS prev_batch_id, p.total AS prev_total
    FROM totals t
    JOIN totals p
      ON p.cpms_id = t.cpms_id AND p.visit_number = t.visit_number AND p.study_arm = t.study_arm
     AND p.batch_id = (
            SELECT max(q.batch_id) FROM totals q
            WHERE q.cpms_id = t.cpms_id AND q.visit_number = t.visit_number
              AND q.study_arm = t.study_arm AND q.batch_id < t.batch_id)
)
SELECT cpms_id, visit_number, study_arm, batch_id, total, prev_batch_id, prev_total,
       total - prev_total AS change
FROM paired
WHERE total <> prev_total
