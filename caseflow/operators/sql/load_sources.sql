SELECT 'participants' AS table_name, count(*) AS rows_read, count(*) AS rows_valid,
       0 AS rows_quarantined FROM participants
UNION ALL
SELECT 'programs', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT coalesce(program_end < program_start, FALSE)
             OR NOT EXISTS (SELECT 1 FROM participants pa
                            WHERE pa.participant_id = p.participant_id) AS bad
      FROM programs p)
UNION ALL
SELECT 'services', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT coalesce(service_end < service_start, FALSE)
             OR NOT EXISTS (SELECT 1 FROM programs p WHERE p.program_id = s.program_id) AS bad
      FROM services s)
UNION ALL
SELECT 'service_grants', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT coalesce(grant_end < grant_start, FALSE)
             OR NOT EXISTS (SELECT 1 FROM services s WHERE s.service_id = g.service_id) AS bad
      FROM service_grants g)
UNION ALL
SELECT 'staff_assignments', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT coalesce(staff_end_date < staff_start_date, FALSE) AS bad FROM staff_assignments)
UNION ALL
SELECT 'case_sessions', count(*), count(*), 0 FROM case_sessions
UNION ALL
SELECT 'linkages', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT coalesce(end_date < start_date, FALSE) AS bad FROM linkages)
UNION ALL
SELECT 'assessments', count(*), count(*), 0 FROM assessments
UNION ALL
SELECT 'service_plans', count(*), count(*), 0 FROM service_plans
UNION ALL
SELECT 'custody_statuses', count(*), count(*), 0 FROM custody_statuses
UNION ALL
SELECT 'court_cases', count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT coalesce(case_end < case_start, FALSE) AS bad FROM court_cases)
UNION ALL
SELECT 'critical_incidents', count(*), count(*), 0 FROM critical_incidents
