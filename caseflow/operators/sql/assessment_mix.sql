WITH people AS (SELECT DISTINCT participant_id FROM ${period_cohort} c),
rows AS (
    SELECT DISTINCT a.* FROM assessments a JOIN people p ON p.participant_id = a.participant_id
    WHERE NOT ${timeframe} OR a.assessment_date BETWEEN ${t1} AND ${t2}
),
labelled AS (
    SELECT *, CASE WHEN lower(trim(assessment_form)) = 'assm' THEN 'Asset'
                   WHEN lower(trim(assessment_form)) LIKE '%bp%'
                     OR lower(trim(assessment_form)) LIKE '%pcl%' THEN 'Risk'
                   WHEN lower(trim(assessment_form)) = 'outreach eligibility' THEN 'Eligibility'
                   WHEN lower(trim(assessment_form)) IN ('safety assessment', 'safety intervention')
                        THEN 'Safety'
                   ELSE 'Protective' END AS assessment_category
    FROM rows
)
SELECT assessment_category,
       CASE WHEN ${distinct_clients} THEN count(DISTINCT participant_id) ELSE count(*) END AS count
FROM labelled GROUP BY assessment_category
