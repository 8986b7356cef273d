WITH st AS (
    SELECT participant_id, full_name, staff_start_date, staff_end_date,
           CASE lower(trim(staff_type))
                WHEN 'case manager' THEN 'case management'
                WHEN 'assigned attorney' THEN 'legal'
                WHEN 'outreach worker' THEN 'outreach'
                WHEN 'therapist' THEN 'therapy'
                WHEN 'victim services advocate' THEN 'victim services' END AS type_key
    FROM staff_assignments
),
fit AS (
    SELECT s.service_id, st.full_name, st.staff_start_date, st.staff_end_date
    FROM services s
    JOIN st ON st.participant_id = s.participant_id AND st.type_key = lower(trim(s.service_type))
    WHERE st.staff_start_date >= s.service_start - INTERVAL 99 DAY
      AND (s.service_end IS NULL OR st.staff_start_date <= s.service_end)
      AND (st.staff_end_date IS NULL OR st.staff_end_date >= s.service_start)
),
per AS (
    SELECT service_id, bool_or(staff_end_date IS NULL) AS any_open, max(staff_end_date) AS last_end
    FROM fit GROUP BY service_id
),
kept AS (
    SELECT f.* FROM fit f JOIN per USING (service_id)
    WHERE (per.any_open AND f.staff_end_date IS NULL)
       OR (NOT per.any_open AND f.staff_end_date = per.last_end)
),
names AS (
    SELECT service_id, full_name, max(staff_start_date) AS name_start
    FROM kept WHERE full_name IS NOT NULL GROUP BY service_id, full_name
),
joined AS (
    SELECT service_id, string_agg(full_name, ', ' ORDER BY name_start DESC NULLS LAST, full_name)
           AS staff
    FROM names GROUP BY service_id
),
spans AS (
    SELECT service_id, min(staff_start_date) AS staff_start, max(staff_end_date) AS staff_end
    FROM kept GROUP BY service_id
)
SELECT s.participant_id, s.service_id, s.service_type, s.service_start, s.service_end,
       coalesce(j.staff, 'MISSING') AS assigned_staff, sp.staff_start, sp.staff_end,
       CASE WHEN s.service_start = max(s.service_start) OVER (
                PARTITION BY s.participant_id, lower(trim(s.service_type))) THEN 1 END
       AS latest_service
FROM services s
LEFT JOIN joined j ON j.service_id = s.service_id
LEFT JOIN spans sp ON sp.service_id = s.service_id
