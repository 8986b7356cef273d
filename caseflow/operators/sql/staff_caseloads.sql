SELECT s.full_name AS staff_name, lower(trim(s.staff_type)) AS staff_type,
       count(DISTINCT s.participant_id) AS caseload
FROM staff_assignments s
WHERE s.full_name IS NOT NULL
  AND s.participant_id IN (SELECT participant_id FROM ${period_cohort} c)
  AND (s.staff_start_date IS NULL OR s.staff_start_date <= ${t2})
  AND (s.staff_end_date IS NULL OR s.staff_end_date >= ${t1})
GROUP BY s.full_name, lower(trim(s.staff_type))
