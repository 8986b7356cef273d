WITH active AS (
    SELECT assigned_staff_id, participant_id, full_name AS staff_name, staff_type,
           staff_start_date,
           CASE WHEN lower(staff_type) LIKE '%case manager%' THEN 'Case Management'
                WHEN lower(staff_type) LIKE '%attorney%' THEN 'Legal'
                ELSE 'Outreach' END AS service_type
    FROM staff_assignments
    WHERE lower(trim(staff_active)) = 'yes' AND staff_end_date IS NULL
),
open_types AS (
    SELECT DISTINCT s.participant_id, trim(s.service_type) AS t
    FROM services s JOIN programs p ON p.program_id = s.program_id
    WHERE s.service_end IS NULL AND p.program_end IS NULL
),
per AS (
    SELECT participant_id, string_agg(t, ', ' ORDER BY t) AS active_services
    FROM open_types WHERE t IS NOT NULL GROUP BY participant_id
),
has_open AS (SELECT DISTINCT participant_id FROM open_types)
SELECT a.assigned_staff_id, a.participant_id, a.service_type, per.active_services, a.staff_name,
       a.staff_type, a.staff_start_date
FROM active a
JOIN has_open h ON h.participant_id = a.participant_id
LEFT JOIN per ON per.participant_id = a.participant_id
WHERE NOT EXISTS (SELECT 1 FROM open_types o WHERE o.participant_id = a.participant_id
                  AND lower(o.t) = lower(a.service_type))
