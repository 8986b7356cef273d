WITH l AS (
    SELECT * FROM linkages
    WHERE participant_id IN (SELECT participant_id FROM ${grant_cohort} x)
      AND (lower(linkage_type) LIKE '%mental health%'
           OR (linkage_type IS NULL AND lower(trim(internal_program)) = 'therapy'))
)
SELECT count(DISTINCT participant_id) FILTER (
           WHERE coalesce(lower(trim(client_initiated)), '') <> 'yes'
             AND linked_date BETWEEN ${t1} AND ${t2}) AS linkages_made,
       count(DISTINCT participant_id) FILTER (WHERE start_date BETWEEN ${t1} AND ${t2})
       AS linkages_started
FROM l
