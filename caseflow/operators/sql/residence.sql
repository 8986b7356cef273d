WITH people AS (SELECT DISTINCT participant_id FROM ${period_cohort} x),
addr AS (
    SELECT participant_id, a.community AS community,
           row_number() OVER (PARTITION BY participant_id
                              ORDER BY a.primary_address DESC NULLS LAST,
                                       a.address_id DESC NULLS LAST) AS rn
    FROM (SELECT participant_id, unnest(addresses) AS a FROM participants)
),
home AS (SELECT participant_id, community FROM addr WHERE rn = 1)
SELECT CASE lower(trim(h.community))
         WHEN 'north lawndale' THEN 'North Lawndale' WHEN 'austin' THEN 'Austin'
         WHEN 'little village' THEN 'Little Village'
         WHEN 'east garfield park' THEN 'East Garfield Park'
         WHEN 'west garfield park' THEN 'West Garfield Park' ELSE 'Other' END AS community,
       count(DISTINCT p.participant_id) AS count
FROM people p LEFT JOIN home h ON h.participant_id = p.participant_id
GROUP BY 1
