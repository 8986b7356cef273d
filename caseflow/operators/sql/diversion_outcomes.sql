WITH stages AS (
    SELECT participant_id, case_outcome, case_outcome_date, s.stage_start, s.stage_end
    FROM (SELECT l.*, unnest(l.stages) AS s FROM ${case_ledger} l
          WHERE l.participant_id IN (SELECT participant_id FROM ${period_cohort} c))
    WHERE lower(s.stage) LIKE '%rjcc%'
),
kept AS (
    SELECT * FROM stages
    WHERE NOT ${timeframe}
       OR ((stage_start IS NULL OR stage_start <= ${t2}) AND (stage_end IS NULL OR stage_end >= ${t1})
           AND (case_outcome_date IS NULL OR case_outcome_date >= ${t1}))
)
SELECT count(DISTINCT participant_id) AS total_enrolled,
       count(DISTINCT participant_id) FILTER (WHERE case_outcome_date <= ${t2}) AS total_completed,
       count(DISTINCT participant_id) FILTER (
           WHERE case_outcome_date <= ${t2} AND lower(case_outcome) LIKE '%dismissed%')
       AS successfully_completed,
       count(DISTINCT participant_id) FILTER (
           WHERE case_outcome_date <= ${t2} AND coalesce(lower(case_outcome) NOT LIKE '%dismissed%', TRUE))
       AS unsuccessfully_completed
FROM kept
