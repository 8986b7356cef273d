WITH starts AS (
    SELECT participant_id, min(program_start) AS first_start FROM ${period_cohort} c
    WHERE lower(trim(program_type)) <> 'rjcc' GROUP BY participant_id
),
forms AS (
    SELECT a.* FROM assessments a JOIN starts s ON s.participant_id = a.participant_id
    WHERE lower(trim(a.assessment_form)) = 'assm' AND a.score > 0
      AND a.assessment_date >= s.first_start
),
first_day AS (SELECT participant_id, min(assessment_date) AS d0 FROM forms GROUP BY participant_id),
vals AS (
    SELECT f.participant_id, f.assessment_date, fd.d0, v.name, v.val
    FROM forms f JOIN first_day fd ON fd.participant_id = f.participant_id,
    LATERAL (VALUES ('sum', f.score), ('edu_adult', f.domain_scores.edu_adult),
        ('edu_juv', f.domain_scores.edu_juv), ('employment', f.domain_scores.employment),
        ('family_relations', f.domain_scores.family_relations),
        ('peer_relations', f.domain_scores.peer_relations), ('legal', f.domain_scores.legal),
        ('community_involvement', f.domain_scores.community_involvement),
        ('mental_health', f.domain_scores.mental_health),
        ('substance_abuse', f.domain_scores.substance_abuse), ('safety', f.domain_scores.safety),
        ('housing', f.domain_scores.housing), ('food', f.domain_scores.food),
        ('life_skills', f.domain_scores.life_skills), ('mobility', f.domain_scores.mobility)) v(name, val)
),
per AS (
    SELECT participant_id, name,
           max(val) FILTER (WHERE assessment_date = d0) AS base,
           max(val) FILTER (WHERE assessment_date > d0) AS later
    FROM vals GROUP BY participant_id, name
)
SELECT 'Have an ASSM' AS assm_domain, count(DISTINCT participant_id) AS total_clients FROM forms
HAVING count(*) > 0
UNION ALL
SELECT 'Multiple ASSMs', count(*) FROM (
    SELECT participant_id FROM forms GROUP BY participant_id
    HAVING count(DISTINCT assessment_date) >= 2) m HAVING count(*) > 0
UNION ALL
SELECT name, count(*) FROM per WHERE later > base GROUP BY name
