WITH g AS (
    SELECT participant_id, bool_or(new_client = 'new') AS has_new,
           bool_or(new_client = 'continuing') AS has_cont
    FROM ${grant_cohort} x GROUP BY participant_id
),
other AS (
    SELECT c.participant_id, c.service_type FROM ${period_cohort} c
    WHERE c.grant_type IS NOT NULL
      AND lower(trim(c.grant_type)) <> CASE ${grant} WHEN 'idhs' THEN 'idhs vp'
                                                     WHEN 'idhs_r' THEN 'idhs - r'
                                                     WHEN 'cvi' THEN 'icjia - cvi'
                                                     WHEN 'r3' THEN 'icjia - r3'
                                                     WHEN 'scan' THEN 'dfss - scan'
                                                     WHEN 'ryds' THEN 'idhs - ryds' END
)
SELECT 'Received ' || o.service_type AS detail_service_type,
       count(DISTINCT o.participant_id) FILTER (WHERE g.has_new) AS new,
       count(DISTINCT o.participant_id) FILTER (WHERE g.has_cont) AS continuing
FROM other o JOIN g ON g.participant_id = o.participant_id
GROUP BY 1
