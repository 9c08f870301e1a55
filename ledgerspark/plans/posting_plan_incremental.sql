-- After all runs: the same plan as one full posting run.
SELECT * FROM ({{posting_plan}})
