WITH people AS (SELECT DISTINCT participant_id FROM ${period_cohort} c),
days AS (
    SELECT a.participant_id,
           CASE WHEN lower(trim(a.assessment_form)) = 'assm' THEN 'ASSM'
                ELSE trim(a.assessment_form) END AS assessment_type,
           a.assessment_date, max(a.score) AS score
    FROM assessments a JOIN people p ON p.participant_id = a.participant_id
    WHERE a.assessment_date IS NOT NULL
    GROUP BY 1, 2, 3
),
per AS (
    SELECT participant_id, assessment_type, min(assessment_date) AS d1,
           max(assessment_date) AS d2, count(*) AS n,
           arg_min_null(score, assessment_date) AS s1, arg_max_null(score, assessment_date) AS s2
    FROM days GROUP BY 1, 2
),
kept AS (
    SELECT * FROM per
    WHERE n >= 2
      AND (NOT ${timeframe} OR (d1 <= ${t2} AND d2 >= ${t1}))
      AND (${min_score} IS NULL OR s1 >= ${min_score})
)
SELECT assessment_type, count(*) AS total_reassessed,
       count(*) FILTER (WHERE s2 < s1) AS lowered,
       count(*) FILTER (WHERE s2 = s1) AS remained,
       count(*) FILTER (WHERE s2 > s1) AS increased
FROM kept GROUP BY assessment_type
