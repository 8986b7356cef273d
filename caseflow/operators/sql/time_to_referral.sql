WITH starts AS (SELECT DISTINCT participant_id, program_start FROM ${period_cohort} c),
hits AS (
    SELECT s.participant_id, l.linked_date,
           trunc((((year(l.linked_date) * 12 + month(l.linked_date)) * 32 + day(l.linked_date))
                - ((year(s.program_start) * 12 + month(s.program_start)) * 32
                   + day(s.program_start))) / 32) AS m,
           trunc((((year(${t2}) * 12 + month(${t2})) * 32 + day(${t2}))
                - ((year(l.linked_date) * 12 + month(l.linked_date)) * 32
                   + day(l.linked_date))) / 32) AS recent
    FROM starts s JOIN linkages l ON l.participant_id = s.participant_id
    WHERE (l.linked_date > s.program_start OR l.start_date > s.program_start)
      AND l.linked_date <= ${t2}
      AND (NOT ${staff_only} OR coalesce(lower(trim(l.client_initiated)), '') <> 'yes')
)
SELECT (SELECT count(DISTINCT participant_id) FROM starts) AS total_clients,
       count(DISTINCT participant_id) AS has_links,
       count(DISTINCT participant_id) FILTER (WHERE m <= 3) AS first_3,
       count(DISTINCT participant_id) FILTER (WHERE m <= 6) AS first_6,
       count(DISTINCT participant_id) FILTER (WHERE m <= 9) AS first_9,
       count(DISTINCT participant_id) FILTER (WHERE recent < 1) AS this_month
FROM hits
