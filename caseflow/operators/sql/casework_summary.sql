WITH cm AS (
    SELECT DISTINCT participant_id, service_start AS cm_start
    FROM ${period_cohort} c
    WHERE lower(trim(service_type)) = 'case management'
      AND program_end IS NULL AND service_end IS NULL
),
links AS (
    SELECT cm.participant_id, cm.cm_start, count(DISTINCT l.linkage_id) AS linkage_count,
           max(l.linked_date) AS latest_linkage
    FROM cm JOIN linkages l ON l.participant_id = cm.participant_id
    WHERE coalesce(lower(trim(l.client_initiated)), '') <> 'yes'
      AND (l.linked_date >= cm.cm_start OR l.start_date >= cm.cm_start)
    GROUP BY cm.participant_id, cm.cm_start
),
plans AS (
    SELECT participant_id, max(isp_start) AS isp_start, max(latest_update) AS isp_update
    FROM service_plans GROUP BY participant_id
),
sess AS (
    SELECT cm.participant_id, cm.cm_start,
           count(DISTINCT s.session_date) FILTER (
               WHERE lower(trim(s.successful_contact)) = 'yes') AS total_sessions,
           max(s.session_date) FILTER (
               WHERE lower(trim(s.successful_contact)) = 'yes') AS latest_session,
           count(DISTINCT s.session_date) AS total_attempts,
           max(s.session_date) AS latest_attempt
    FROM cm JOIN case_sessions s ON s.participant_id = cm.participant_id
    WHERE lower(trim(s.contact_type)) = 'case management' AND s.session_date >= cm.cm_start
    GROUP BY cm.participant_id, cm.cm_start
)
SELECT cm.participant_id, cm.cm_start, links.latest_linkage,
       coalesce(links.linkage_count, 0) AS linkage_count, plans.isp_start, plans.isp_update,
       sess.latest_session, coalesce(sess.total_sessions, 0) AS total_sessions,
       sess.latest_attempt, coalesce(sess.total_attempts, 0) AS total_attempts
FROM cm
LEFT JOIN links ON links.participant_id = cm.participant_id AND links.cm_start IS NOT DISTINCT FROM cm.cm_start
LEFT JOIN plans ON plans.participant_id = cm.participant_id
LEFT JOIN sess ON sess.participant_id = cm.participant_id AND sess.cm_start IS NOT DISTINCT FROM cm.cm_start
