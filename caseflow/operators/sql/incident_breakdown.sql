SELECT type_incident,
       count(*) FILTER (WHERE num_deceased > 0) AS fatal,
       count(*) FILTER (WHERE num_deceased = 0) AS non_fatal,
       CAST(NULL AS VARCHAR) AS how_hear, CAST(NULL AS BIGINT) AS count
FROM critical_incidents
WHERE incident_date BETWEEN ${t1} AND ${t2} AND lower(how_hear) LIKE '%cpic%'
GROUP BY type_incident
