SELECT new_client, language_primary, count(DISTINCT participant_id) AS count
FROM ${grant_cohort} x GROUP BY new_client, language_primary
