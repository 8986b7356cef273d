SELECT min(trim(linkage_type)) AS linkage_type, count(DISTINCT participant_id) AS participants
FROM linkages l
WHERE l.participant_id IN (SELECT participant_id FROM ${period_cohort} c)
  AND l.start_date BETWEEN ${t1} AND ${t2}
  AND (lower(l.linkage_type) LIKE '%education%' OR lower(l.linkage_type) LIKE '%employ%'
       OR lower(l.linkage_type) LIKE '%work%')
GROUP BY lower(trim(linkage_type))
