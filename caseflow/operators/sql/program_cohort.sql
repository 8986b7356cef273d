SELECT participant_id, program_id, program_type, service_id, service_type, grant_id, grant_type
FROM ${period_cohort} c
WHERE lower(program_type) LIKE '%chd%'
   OR lower(program_type) LIKE '%community navigation%'
   OR lower(program_type) LIKE '%violence prevention%'
