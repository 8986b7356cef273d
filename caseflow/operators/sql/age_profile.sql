WITH c AS (SELECT * FROM ${period_cohort} x),
per AS (
    SELECT participant_id, max(age) AS stored, max(birth_date) AS birth,
           max(program_start) AS latest_start
    FROM c GROUP BY participant_id
),
clocks AS (
    SELECT participant_id, 'current_age' AS clock, stored AS years FROM per
    UNION ALL
    SELECT participant_id, 'enrollment_age', floor((latest_start - birth) / 365) FROM per
    UNION ALL
    SELECT participant_id, 'stint_start_age', floor((${t1} - birth) / 365) FROM per
),
banded AS (
    SELECT participant_id, clock,
           CASE WHEN years IS NULL THEN 'missing' WHEN years < ${age} THEN 'juvenile'
                WHEN years <= 25 THEN 'emerging adult' ELSE 'adult' END AS age_group
    FROM clocks
),
groups(age_group) AS (VALUES ('juvenile'), ('emerging adult'), ('adult'), ('missing'))
SELECT g.age_group,
       count(DISTINCT b.participant_id) FILTER (WHERE clock = 'current_age') AS current_age,
       count(DISTINCT b.participant_id) FILTER (WHERE clock = 'enrollment_age') AS enrollment_age,
       count(DISTINCT b.participant_id) FILTER (WHERE clock = 'stint_start_age') AS stint_start_age
FROM groups g LEFT JOIN banded b ON b.age_group = g.age_group
GROUP BY g.age_group
