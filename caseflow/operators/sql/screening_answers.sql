WITH people AS (
    SELECT DISTINCT participant_id FROM ${period_cohort} c
    WHERE lower(trim(service_type)) = 'outreach'
      AND (NOT ${new_clients} OR service_start BETWEEN ${t1} AND ${t2})
),
forms AS (
    SELECT a.* FROM assessments a JOIN people p ON p.participant_id = a.participant_id
    WHERE lower(trim(a.assessment_form)) = 'outreach eligibility' AND a.assessment_date IS NOT NULL
),
latest AS (
    SELECT f.* FROM forms f
    WHERE f.assessment_date = (SELECT max(g.assessment_date) FROM forms g
                               WHERE g.participant_id = f.participant_id)
)
SELECT count(DISTINCT participant_id) AS total,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(eligibility_answers.asi)) = 'yes') AS asi,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(eligibility_answers.jsi)) = 'yes') AS jsi,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(eligibility_answers.rvv)) = 'yes') AS rvv,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(eligibility_answers.orvv)) = 'yes') AS orvv,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(eligibility_answers.vab)) = 'yes') AS vab,
       count(DISTINCT participant_id) FILTER (WHERE lower(trim(eligibility_answers.fasi)) = 'yes') AS fasi,
       count(DISTINCT participant_id) FILTER (
           WHERE lower(trim(eligibility_answers.violent_felony_conviction)) = 'yes')
       AS violent_felony_conviction,
       count(DISTINCT participant_id) FILTER (
           WHERE lower(trim(eligibility_answers.known_potential_safety_concerns)) = 'yes')
       AS known_potential_safety_concerns,
       count(DISTINCT participant_id) FILTER (
           WHERE lower(trim(eligibility_answers.experienced_trauma)) = 'yes') AS experienced_trauma,
       count(DISTINCT participant_id) FILTER (
           WHERE lower(trim(eligibility_answers.benefit_from_outreach)) = 'yes')
       AS benefit_from_outreach
FROM latest
