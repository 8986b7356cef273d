SELECT p.program_id, p.participant_id, p.program_type, p.program_start, p.program_end,
       pa.first_name, pa.last_name, pa.case_managers, pa.outreach_workers, pa.attorneys
FROM programs p
LEFT JOIN participants pa ON pa.participant_id = p.participant_id
WHERE (lower(p.program_type) LIKE '%chd%' OR lower(p.program_type) LIKE '%community navigation%')
  AND (p.program_end IS NULL OR p.program_end >= ${t1})
  AND NOT EXISTS (SELECT 1 FROM services s WHERE s.program_id = p.program_id)
