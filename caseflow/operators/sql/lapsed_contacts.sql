SELECT participant_id, cm_start, latest_linkage, isp_update,
       CASE WHEN ${successful_sessions} THEN latest_session ELSE latest_attempt END AS latest_contact
FROM ${casework_summary} w
WHERE (latest_linkage IS NULL OR ${t1} - latest_linkage > 31)
  AND (isp_update IS NULL OR ${t1} - isp_update > 31)
  AND (CASE WHEN ${successful_sessions} THEN latest_session ELSE latest_attempt END IS NULL
       OR ${t1} - CASE WHEN ${successful_sessions} THEN latest_session ELSE latest_attempt END > 31)
