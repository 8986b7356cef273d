WITH starts AS (SELECT DISTINCT participant_id, program_start FROM ${period_cohort} c),
near AS (
    SELECT s.participant_id, s.program_start, cs.custody_status_id, cs.custody_status,
           cs.custody_status_date
    FROM starts s
    LEFT JOIN ${stint_counts} sc ON sc.participant_id = s.participant_id
    JOIN custody_statuses cs ON cs.participant_id = s.participant_id
    WHERE cs.custody_status_date IS NOT NULL
      AND (sc.stint_count = 1 OR cs.custody_status_date >= s.program_start - INTERVAL 90 DAY)
),
best AS (
    SELECT participant_id, program_start,
           arg_max_null(custody_status, custody_status_id) AS custody_status,
           arg_max_null(custody_status_date, custody_status_id) AS custody_status_date
    FROM near GROUP BY participant_id, program_start
)
SELECT s.participant_id, s.program_start,
       CASE WHEN b.participant_id IS NULL THEN 'MISSING' ELSE b.custody_status END AS custody_status,
       b.custody_status_date
FROM starts s LEFT JOIN best b ON b.participant_id = s.participant_id
     AND b.program_start IS NOT DISTINCT FROM s.program_start
