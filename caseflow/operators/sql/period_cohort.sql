SELECT sp.participant_id, sp.program_id, sp.program_type, sp.program_start, sp.program_end,
       sp.service_id, sp.service_type, sp.service_start, sp.service_end,
       CASE WHEN g_live THEN sp.grant_id END AS grant_id,
       CASE WHEN g_live THEN sp.grant_type END AS grant_type,
       CASE WHEN g_live THEN sp.grant_start END AS grant_start,
       CASE WHEN g_live THEN sp.grant_end END AS grant_end,
       pa.first_name, pa.last_name, pa.gender, pa.race, pa.age, pa.birth_date,
       pa.language_primary, pa.case_managers, pa.outreach_workers, pa.attorneys
FROM (
    SELECT *, (grant_start IS NULL OR grant_start <= ${t2})
              AND (grant_end IS NULL OR grant_end >= ${t1}) AS g_live
    FROM ${episode_spine}
) sp
JOIN participants pa ON pa.participant_id = sp.participant_id
WHERE sp.service_id IS NOT NULL
  AND (sp.program_start IS NULL OR sp.program_start <= ${t2})
  AND (sp.program_end IS NULL OR sp.program_end >= ${t1})
  AND (sp.service_start IS NULL OR sp.service_start <= ${t2})
  AND (sp.service_end IS NULL OR sp.service_end >= ${t1})
