-- Provider organisations on activities that the provider list does not hold exactly.
SELECT provider_org, count(*) AS row_count, count(DISTINCT study_id) AS studies
FROM activity_rows
WHERE provider_org IS NOT NULL
  AND provider_org NOT IN (SELECT provider_org FROM provider_orgs)
GROUP BY provider_org
