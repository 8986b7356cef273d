WITH closed AS (
    SELECT DISTINCT participant_id FROM ${episode_spine} sp
    WHERE lower(trim(service_type)) = 'case management'
      AND service_end BETWEEN ${t1} AND ${t2}
),
managers AS (
    SELECT DISTINCT participant_id, full_name FROM staff_assignments
    WHERE lower(staff_type) LIKE '%case manager%'
)
SELECT m.full_name AS staff_name, count(DISTINCT c.participant_id) AS closed_clients
FROM closed c LEFT JOIN managers m ON m.participant_id = c.participant_id
GROUP BY m.full_name
