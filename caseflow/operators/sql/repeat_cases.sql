WITH cases AS (
    SELECT l.participant_id, l.case_start,
           min(l.case_start) OVER (PARTITION BY l.participant_id) AS first_start
    FROM ${case_ledger} l
    WHERE l.case_start IS NOT NULL
      AND l.participant_id IN (SELECT participant_id FROM ${period_cohort} c)
)
SELECT count(DISTINCT participant_id) AS total_clients,
       count(DISTINCT participant_id) FILTER (WHERE case_start > first_start) AS total_rearrested,
       count(DISTINCT participant_id) FILTER (
           WHERE case_start > first_start AND case_start BETWEEN ${t1} AND ${t2})
       AS timeframe_rearrested
FROM cases
