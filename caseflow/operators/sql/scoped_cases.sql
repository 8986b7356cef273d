SELECT l.* FROM ${case_ledger} l
WHERE (NOT ${active_only} OR l.participant_id IN (
          SELECT s.participant_id FROM services s JOIN programs p ON p.program_id = s.program_id
          WHERE s.service_end IS NULL AND p.program_end IS NULL
            AND lower(trim(s.service_type)) = 'legal'))
  AND CASE WHEN ${new_cases} THEN coalesce(l.case_start BETWEEN ${t1} AND ${t2}, FALSE)
           ELSE coalesce(l.case_outcome_date BETWEEN ${t1} AND ${t2}, FALSE)
                OR (l.case_outcome_date IS NULL AND (l.case_end IS NULL OR l.case_end >= ${t1}))
      END
