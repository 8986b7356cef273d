WITH pc AS (SELECT * FROM ${period_cohort} x),
led AS (SELECT * FROM ${case_ledger} y),
stage_rows AS (SELECT participant_id, unnest(stages) AS s FROM led),
q AS (
    SELECT participant_id FROM stage_rows
    WHERE lower(s.stage) LIKE '%rjcc%' AND s.stage_start < ${t2}
      AND (s.stage_end IS NULL OR s.stage_end BETWEEN ${t1} AND ${t2})
    UNION
    SELECT participant_id FROM led
    WHERE lower(case_outcome) LIKE '%diverted%' OR lower(case_status) LIKE '%divers%'
),
types AS (
    SELECT participant_id, count(DISTINCT lower(trim(program_type))) AS n,
           count(DISTINCT coalesce(lower(trim(program_type)), chr(0))) AS n_with_null
    FROM pc GROUP BY participant_id
)
SELECT pc.participant_id, pc.program_id, pc.program_type, pc.service_id, pc.service_type,
       pc.grant_id, t.n AS program_count
FROM pc JOIN types t ON t.participant_id = pc.participant_id
WHERE pc.participant_id IN (SELECT participant_id FROM q)
  AND (lower(pc.program_type) LIKE '%rjcc%' OR t.n_with_null = 1)
