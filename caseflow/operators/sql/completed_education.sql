SELECT DISTINCT l.linkage_id, l.participant_id, l.linkage_org, l.comments
FROM linkages l
WHERE l.participant_id IN (SELECT participant_id FROM ${period_cohort} c)
  AND lower(l.linkage_type) LIKE '%education%'
  AND l.end_date BETWEEN ${t1} AND ${t2}
  AND lower(trim(l.end_status)) = 'successfully completed'
