SELECT CASE WHEN ${column} = 'race' THEN race ELSE gender END AS value,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'new') AS new,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'continuing') AS continuing
FROM ${grant_cohort} x GROUP BY 1
