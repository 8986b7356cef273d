WITH starts AS (
    SELECT participant_id, min(program_start) AS first_start FROM ${period_cohort} c
    WHERE lower(program_type) LIKE '%chd%' OR lower(program_type) LIKE '%community navigation%'
    GROUP BY participant_id
),
forms AS (
    SELECT a.* FROM assessments a JOIN starts s ON s.participant_id = a.participant_id
    WHERE lower(trim(a.assessment_form)) = 'assm' AND a.assessment_date >= s.first_start
),
pick AS (
    SELECT participant_id,
           CASE WHEN ${pick} = 'min' THEN min(assessment_date) ELSE max(assessment_date) END AS d
    FROM forms GROUP BY participant_id
),
chosen AS (
    SELECT f.* FROM forms f JOIN pick p ON p.participant_id = f.participant_id
    AND f.assessment_date = p.d
),
scores AS (
    SELECT participant_id, 'education' AS domain,
           coalesce(domain_scores.edu_adult BETWEEN 1 AND ${cutoff}, FALSE)
             OR coalesce(domain_scores.edu_juv BETWEEN 1 AND ${cutoff}, FALSE) AS crisis,
           domain_scores.edu_adult IS NOT NULL OR domain_scores.edu_juv IS NOT NULL AS scored
    FROM chosen
    UNION ALL
    SELECT participant_id, d.name,
           coalesce(d.v BETWEEN 1 AND ${cutoff}, FALSE), d.v IS NOT NULL
    FROM chosen, LATERAL (VALUES
        ('employment', domain_scores.employment), ('family_relations', domain_scores.family_relations),
        ('peer_relations', domain_scores.peer_relations), ('legal', domain_scores.legal),
        ('community_involvement', domain_scores.community_involvement),
        ('mental_health', domain_scores.mental_health),
        ('substance_abuse', domain_scores.substance_abuse), ('safety', domain_scores.safety),
        ('housing', domain_scores.housing), ('food', domain_scores.food),
        ('life_skills', domain_scores.life_skills), ('mobility', domain_scores.mobility)) d(name, v)
),
domains(domain) AS (VALUES ('education'), ('employment'), ('family_relations'),
    ('peer_relations'), ('legal'), ('community_involvement'), ('mental_health'),
    ('substance_abuse'), ('safety'), ('housing'), ('food'), ('life_skills'), ('mobility')),
counted AS (
    SELECT d.domain,
           count(DISTINCT s.participant_id) FILTER (WHERE s.crisis) AS crisis_scores,
           count(DISTINCT s.participant_id) FILTER (WHERE s.scored) AS total_participants
    FROM domains d LEFT JOIN scores s ON s.domain = d.domain GROUP BY d.domain
)
SELECT domain, crisis_scores, total_participants,
       CAST(crisis_scores AS DOUBLE) / nullif(total_participants, 0) AS crisis_percentage
FROM counted
