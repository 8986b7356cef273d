WITH c AS (SELECT x.*, pr.close_reason FROM ${period_cohort} x
           JOIN programs pr ON pr.program_id = x.program_id),
per AS (
    SELECT participant_id,
           count(DISTINCT program_type) AS n,
           count(DISTINCT CASE WHEN program_start BETWEEN ${t1} AND ${t2}
                 THEN row(program_type, program_start, program_end) END) AS s,
           count(DISTINCT CASE WHEN program_end BETWEEN ${t1} AND ${t2}
                 THEN row(program_type, program_start, program_end) END) AS e
    FROM c GROUP BY participant_id
),
st AS (
    SELECT participant_id,
           CASE WHEN n = s AND n = e THEN 'started_ended' WHEN n = s THEN 'started'
                WHEN n = e THEN 'ended' ELSE 'continuing' END AS status
    FROM per
)
SELECT 'TOTAL' AS status, count(*) AS count FROM st
UNION ALL
SELECT status, count(*) FROM st GROUP BY status
UNION ALL
SELECT 'Close Reason: ' || close_reason, count(DISTINCT c.participant_id)
FROM c JOIN st ON st.participant_id = c.participant_id
WHERE st.status IN ('ended', 'started_ended') AND close_reason IS NOT NULL
GROUP BY close_reason
