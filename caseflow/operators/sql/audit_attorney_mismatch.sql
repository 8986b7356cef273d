WITH legal AS (
    SELECT st.participant_id, st.service_id, st.assigned_staff
    FROM ${service_staffing} st
    JOIN services s ON s.service_id = st.service_id
    JOIN programs p ON p.program_id = s.program_id
    WHERE s.service_end IS NULL AND lower(trim(s.service_type)) = 'legal'
      AND (lower(p.program_type) LIKE '%chd%' OR lower(p.program_type) LIKE '%community navigation%'
           OR lower(p.program_type) LIKE '%violence prevention%')
),
cases AS (
    SELECT c.mycase_id, c.participant_id, c.attorney, l.service_id, l.assigned_staff,
           lower(string_split(trim(c.attorney), ' ')[-1]) AS word
    FROM ${scoped_cases} c LEFT JOIN legal l ON l.participant_id = c.participant_id
    WHERE c.attorney IS NOT NULL
)
SELECT mycase_id, participant_id, attorney, assigned_staff,
       CASE WHEN service_id IS NULL OR lower(trim(assigned_staff)) = 'missing'
            THEN 'Missing in client system' ELSE 'Attorney differs' END AS item
FROM cases
WHERE service_id IS NULL OR lower(trim(assigned_staff)) = 'missing'
   OR position(word IN lower(assigned_staff)) = 0
