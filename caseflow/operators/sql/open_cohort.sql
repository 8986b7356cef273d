SELECT sp.participant_id, program_id, program_type, service_id, service_type, grant_id, grant_type
FROM ${episode_spine} sp
WHERE service_id IS NOT NULL AND grant_id IS NOT NULL
  AND program_end IS NULL AND service_end IS NULL AND grant_end IS NULL
  AND sp.participant_id IN (SELECT participant_id FROM participants)
