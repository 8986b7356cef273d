SELECT type_incident, CAST(coalesce(sum(num_individuals), 0) AS BIGINT) AS total_ppl
FROM critical_incidents
WHERE incident_date BETWEEN ${t1} AND ${t2} AND num_deceased > 0
GROUP BY type_incident
