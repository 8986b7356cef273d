WITH svc AS (
    SELECT s.*, p.program_end FROM services s JOIN programs p ON p.program_id = s.program_id
    WHERE lower(p.program_type) LIKE '%chd%'
      AND (p.program_end IS NULL OR p.program_end >= ${t1})
      AND (s.service_end IS NULL OR s.service_end >= ${t1})
),
g AS (
    SELECT service_id, count(*) AS n, count(*) FILTER (WHERE grant_end IS NULL) AS n_open
    FROM service_grants WHERE grant_id IS NOT NULL GROUP BY service_id
),
flagged AS (
    SELECT svc.*, CASE WHEN g.service_id IS NULL THEN 'no grant'
                       WHEN svc.service_end IS NULL AND g.n_open = 0 THEN 'grant ended' END AS reason
    FROM svc LEFT JOIN g ON g.service_id = svc.service_id
)
SELECT f.service_id, f.program_id, f.participant_id, f.service_type, f.service_start,
       f.service_end, f.reason, pa.first_name, pa.last_name
FROM flagged f LEFT JOIN participants pa ON pa.participant_id = f.participant_id
WHERE f.reason IS NOT NULL
