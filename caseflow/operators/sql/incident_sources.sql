SELECT count(*) FILTER (WHERE lower(how_hear) LIKE '%cpic%') AS cpic,
       count(*) FILTER (WHERE how_hear IS NOT NULL AND lower(how_hear) NOT LIKE '%cpic%') AS non_cpic
FROM critical_incidents WHERE incident_date BETWEEN ${t1} AND ${t2}
