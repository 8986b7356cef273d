SELECT min(trim(race)) AS value, count(DISTINCT participant_id) AS count
FROM ${period_cohort} c
GROUP BY lower(trim(race))
