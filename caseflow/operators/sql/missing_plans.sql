SELECT participant_id, cm_start, linkage_count, latest_linkage, isp_start
FROM ${casework_summary} w
WHERE isp_update IS NULL
