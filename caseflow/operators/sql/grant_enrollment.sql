WITH g AS (SELECT * FROM ${grant_cohort} x)
SELECT 'TOTAL' AS service_type, count(DISTINCT participant_id) AS clients,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'new') AS new,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'continuing') AS continuing,
       count(DISTINCT participant_id) FILTER (WHERE discharged_client = 'program') AS discharged
FROM g
UNION ALL
SELECT service_type, count(DISTINCT participant_id),
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'new'),
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'continuing'),
       count(DISTINCT participant_id) FILTER (WHERE discharged_client IS NOT NULL)
FROM g GROUP BY service_type
