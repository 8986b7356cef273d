SELECT DISTINCT st.participant_id, st.service_type, st.service_start, pa.first_name, pa.last_name
FROM ${service_staffing} st
JOIN services s ON s.service_id = st.service_id
JOIN programs p ON p.program_id = s.program_id
LEFT JOIN participants pa ON pa.participant_id = st.participant_id
WHERE st.latest_service = 1 AND lower(trim(st.assigned_staff)) = 'missing'
  AND CASE WHEN ${active_only} THEN p.program_end IS NULL AND s.service_end IS NULL
           ELSE (p.program_end IS NULL OR p.program_end >= ${t1})
                AND (s.service_end IS NULL OR s.service_end >= ${t1}) END
