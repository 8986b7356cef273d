WITH marks AS (
    SELECT participant_id, session_date, lower(trim(contact_type)) AS contact_key,
           'attempt' AS kind
    FROM case_sessions WHERE session_date IS NOT NULL
    UNION
    SELECT participant_id, session_date, lower(trim(contact_type)), 'success'
    FROM case_sessions
    WHERE session_date IS NOT NULL AND lower(trim(successful_contact)) = 'yes'
)
SELECT participant_id, CAST(date_trunc('month', session_date) AS DATE) AS month,
       count(*) FILTER (WHERE kind = 'attempt') AS attempts,
       count(*) FILTER (WHERE kind = 'success') AS successful
FROM marks GROUP BY 1, 2
