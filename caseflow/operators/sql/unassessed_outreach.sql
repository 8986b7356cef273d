SELECT o.participant_id, o.service_id, p.first_name, p.last_name, o.outreach_start
FROM ${outreach_summary} o
JOIN participants p ON p.participant_id = o.participant_id
WHERE o.program_end IS NULL AND o.service_end IS NULL
  AND o.elig_count = 0 AND o.assessment_count = 0 AND o.intervention_count = 0
