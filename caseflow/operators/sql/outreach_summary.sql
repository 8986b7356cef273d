WITH svc AS (
    SELECT DISTINCT participant_id, service_id, service_start AS outreach_start,
           program_end, service_end
    FROM ${period_cohort} c WHERE lower(trim(service_type)) = 'outreach'
),
f AS (
    SELECT participant_id, lower(trim(assessment_form)) AS form, assessment_date,
           time_of_assessment
    FROM assessments WHERE assessment_date IS NOT NULL
),
stats AS (
    SELECT participant_id,
           count(DISTINCT assessment_date) FILTER (WHERE form = 'outreach eligibility') AS elig_count,
           max(assessment_date) FILTER (WHERE form = 'outreach eligibility') AS latest_elig,
           count(DISTINCT assessment_date) FILTER (WHERE form = 'safety assessment') AS assessment_count,
           max(assessment_date) FILTER (WHERE form = 'safety assessment') AS latest_assessment,
           count(DISTINCT assessment_date) FILTER (WHERE form = 'safety intervention') AS intervention_count,
           max(assessment_date) FILTER (WHERE form = 'safety intervention') AS latest_intervention
    FROM f GROUP BY participant_id
),
tod AS (
    SELECT f.participant_id, min(f.time_of_assessment) AS time_of_intervention
    FROM f JOIN stats s ON s.participant_id = f.participant_id
    WHERE f.form = 'safety intervention' AND f.assessment_date = s.latest_intervention
    GROUP BY f.participant_id
)
SELECT svc.*, coalesce(elig_count, 0) AS elig_count, latest_elig,
       coalesce(assessment_count, 0) AS assessment_count, latest_assessment,
       coalesce(intervention_count, 0) AS intervention_count, latest_intervention,
       tod.time_of_intervention
FROM svc
LEFT JOIN stats ON stats.participant_id = svc.participant_id
LEFT JOIN tod ON tod.participant_id = svc.participant_id
