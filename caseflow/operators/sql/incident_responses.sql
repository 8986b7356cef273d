SELECT count(*) AS total_incidents,
       count(*) FILTER (WHERE lower(trim(did_staff_respond)) = 'yes') AS responded_incidents
FROM critical_incidents WHERE incident_date BETWEEN ${t1} AND ${t2}
