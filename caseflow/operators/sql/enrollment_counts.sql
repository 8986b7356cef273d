SELECT program_type, service_type, grant_type, count(DISTINCT participant_id) AS count
FROM ${period_cohort} c
GROUP BY program_type, service_type, grant_type
