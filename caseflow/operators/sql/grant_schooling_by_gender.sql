WITH people AS (
    SELECT DISTINCT participant_id, gender FROM ${grant_cohort} x WHERE new_client = 'new'
),
school AS (
    SELECT DISTINCT participant_id FROM linkages
    WHERE lower(linkage_type) LIKE '%education%' AND start_date IS NOT NULL
      AND linkage_org IS NOT NULL AND end_status IS NULL
      AND (end_date IS NULL OR end_date > ${t2})
)
SELECT p.gender,
       count(DISTINCT p.participant_id) FILTER (WHERE s.participant_id IS NOT NULL) AS in_school,
       count(DISTINCT p.participant_id) FILTER (WHERE s.participant_id IS NULL) AS other
FROM people p LEFT JOIN school s ON s.participant_id = p.participant_id
GROUP BY p.gender
