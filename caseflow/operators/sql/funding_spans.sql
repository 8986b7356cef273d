WITH g AS (
    SELECT * FROM service_grants
    WHERE grant_id IS NOT NULL AND (grant_end IS NULL OR grant_end > service_start)
),
r AS (
    SELECT p.participant_id, p.program_id, s.service_id, g.grant_id, p.program_type,
           s.service_type, g.grant_type, p.program_start, p.program_end,
           s.service_start AS s_start, s.service_end AS s_end, g.grant_start, g.grant_end,
           coalesce(g.grant_start, s.service_start, p.program_start) AS start_date
    FROM programs p
    LEFT JOIN services s ON s.program_id = p.program_id
    LEFT JOIN g ON g.service_id = s.service_id
),
svc AS (
    SELECT *,
           CASE WHEN coalesce(s_end, program_end) > program_end AND program_end > start_date
                THEN program_end ELSE coalesce(s_end, program_end) END AS eff_s_end
    FROM r
)
SELECT participant_id, program_id, service_id, grant_id, program_type,
       CASE WHEN service_id IS NULL THEN 'NO_SERVICE' ELSE service_type END AS service_type,
       CASE WHEN grant_id IS NULL THEN 'NO_GRANT' ELSE grant_type END AS grant_type,
       start_date,
       CASE WHEN grant_id IS NOT NULL THEN
                CASE WHEN coalesce(grant_end, eff_s_end) > eff_s_end AND eff_s_end > start_date
                     THEN eff_s_end ELSE coalesce(grant_end, eff_s_end) END
            WHEN service_id IS NOT NULL THEN eff_s_end
            ELSE program_end END AS end_date
FROM svc
