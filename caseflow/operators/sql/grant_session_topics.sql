WITH g AS (
    SELECT participant_id, bool_or(new_client = 'new') AS has_new,
           bool_or(new_client = 'continuing') AS has_cont
    FROM ${grant_cohort} x GROUP BY participant_id
),
cm AS (
    SELECT DISTINCT participant_id FROM ${grant_cohort} y
    WHERE lower(trim(service_type)) = 'case management'
),
topics AS (
    SELECT participant_id, trim(unnest(string_split(focus_contact, ','))) AS topic
    FROM case_sessions
    WHERE participant_id IN (SELECT participant_id FROM cm)
      AND session_date BETWEEN ${t1} AND ${t2}
      AND lower(trim(successful_contact)) = 'yes' AND focus_contact IS NOT NULL
)
SELECT t.topic AS detail_service_type,
       count(DISTINCT t.participant_id) FILTER (WHERE g.has_new) AS new,
       count(DISTINCT t.participant_id) FILTER (WHERE g.has_cont) AS continuing
FROM topics t JOIN g ON g.participant_id = t.participant_id
WHERE t.topic <> ''
GROUP BY t.topic
