WITH people AS (
    SELECT DISTINCT participant_id FROM ${period_cohort} c
    WHERE lower(trim(service_type)) = lower(trim(${session_type}))
),
sess AS (
    SELECT DISTINCT s.* FROM case_sessions s JOIN people USING (participant_id)
    WHERE lower(trim(s.contact_type)) = lower(trim(${session_type}))
      AND s.session_date BETWEEN ${t1} AND ${t2}
)
SELECT (SELECT count(*) FROM people) AS total_parts,
       CASE WHEN ${distinct_participants}
            THEN (SELECT count(DISTINCT participant_id) FROM sess)
            ELSE (SELECT count(*) FROM sess) END AS session_attempts,
       CASE WHEN ${distinct_participants}
            THEN (SELECT count(DISTINCT participant_id) FROM sess
                  WHERE lower(trim(successful_contact)) = 'yes')
            ELSE (SELECT count(*) FROM sess WHERE lower(trim(successful_contact)) = 'yes') END
       AS successful_sessions
