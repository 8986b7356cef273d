WITH svc AS (
    SELECT DISTINCT participant_id, service_id, service_start, service_end,
           least(coalesce(service_end, ${t2}), ${t2}) AS until
    FROM ${period_cohort} c
    WHERE lower(trim(service_type)) = lower(trim(${session_type}))
),
ok AS (
    SELECT DISTINCT participant_id, session_date FROM case_sessions
    WHERE lower(trim(contact_type)) = lower(trim(${session_type}))
      AND lower(trim(successful_contact)) = 'yes' AND session_date IS NOT NULL
),
rated AS (
    SELECT svc.service_id, svc.service_start, svc.until,
           count(ok.session_date) AS sessions
    FROM svc LEFT JOIN ok ON ok.participant_id = svc.participant_id
         AND ok.session_date BETWEEN svc.service_start AND svc.until
    GROUP BY svc.participant_id, svc.service_id, svc.service_start, svc.service_end, svc.until
)
SELECT CASE WHEN sessions = 0 THEN 'no sessions'
            WHEN (until - service_start) / sessions <= 7 THEN 'weekly'
            WHEN (until - service_start) / sessions <= 14 THEN 'every two weeks'
            WHEN (until - service_start) / sessions <= 30.4 THEN 'monthly'
            WHEN (until - service_start) / sessions <= 60.8 THEN 'every two months'
            ELSE 'less often' END AS session_rate,
       count(*) AS count
FROM rated GROUP BY 1
