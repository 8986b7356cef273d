WITH l AS (
    SELECT DISTINCT linkage_id, participant_id, end_date, end_status FROM linkages
    WHERE participant_id IN (SELECT participant_id FROM ${period_cohort} c)
      AND end_date BETWEEN ${t1} AND ${t2}
)
SELECT min(trim(end_status)) AS end_status, count(DISTINCT linkage_id) AS linkages,
       count(DISTINCT participant_id) AS participants
FROM l GROUP BY lower(trim(end_status))
