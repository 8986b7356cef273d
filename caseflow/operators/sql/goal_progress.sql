WITH people AS (
    SELECT DISTINCT participant_id FROM ${period_cohort} c
    WHERE lower(trim(service_type)) = 'case management'
),
goals AS (
    SELECT g.goal.goal_domain AS goal_domain, lower(trim(g.goal.latest_status)) AS status
    FROM (SELECT unnest(p.goals) AS goal FROM service_plans p
          WHERE p.participant_id IN (SELECT participant_id FROM people)) g
)
SELECT goal_domain,
       count(*) FILTER (WHERE status = 'in progress') AS in_progress,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'discontinued') AS discontinued,
       count(*) FILTER (WHERE status = 'not yet started') AS not_yet_started
FROM goals GROUP BY goal_domain
