SELECT DISTINCT ON (linkage_id) linkage_id, participant_id, linkage_type, linked_date, start_date,
       end_date, end_status, entered_at
FROM linkages
ORDER BY linkage_id, entered_at DESC
