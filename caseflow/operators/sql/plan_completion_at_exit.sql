WITH people AS (
    SELECT DISTINCT participant_id FROM ${period_cohort} c
    WHERE lower(trim(service_type)) = 'case management'
      AND (service_end IS NOT NULL OR program_end IS NOT NULL)
),
goals AS (
    SELECT participant_id, count(*) AS total,
           count(*) FILTER (WHERE lower(trim(goal.latest_status)) = 'completed') AS done
    FROM (SELECT participant_id, unnest(goals) AS goal FROM service_plans)
    GROUP BY participant_id
)
SELECT CASE WHEN coalesce(g.total, 0) = 0 THEN 'Missing'
            WHEN g.done = g.total THEN '100%'
            WHEN g.done >= 0.5 * g.total THEN '50%-100%'
            WHEN g.done > 0 THEN '0%-50%'
            ELSE '0%' END AS percent_complete,
       count(*) AS count
FROM people p LEFT JOIN goals g ON g.participant_id = p.participant_id
GROUP BY 1
