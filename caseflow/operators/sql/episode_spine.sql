SELECT p.participant_id, p.program_id, p.program_type, p.program_start, p.program_end,
       s.service_id, s.service_type, s.service_start, s.service_end,
       g.grant_id, g.grant_type, g.grant_start, g.grant_end
FROM programs p
LEFT JOIN services s ON s.program_id = p.program_id
LEFT JOIN (SELECT * FROM service_grants WHERE grant_id IS NOT NULL) g ON g.service_id = s.service_id
