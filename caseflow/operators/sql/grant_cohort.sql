WITH g AS (
    SELECT c.*,
           CASE WHEN grant_start BETWEEN ${t1} AND ${t2} THEN 'new' ELSE 'continuing' END
           AS new_client,
           CASE WHEN program_end BETWEEN ${t1} AND ${t2} THEN 'program'
                WHEN coalesce(service_end BETWEEN ${t1} AND ${t2}, FALSE)
                  OR coalesce(grant_end BETWEEN ${t1} AND ${t2}, FALSE) THEN 'service' END
           AS dc
    FROM ${period_cohort} c
    WHERE lower(trim(grant_type)) = CASE ${grant} WHEN 'idhs' THEN 'idhs vp'
                                                  WHEN 'idhs_r' THEN 'idhs - r'
                                                  WHEN 'cvi' THEN 'icjia - cvi'
                                                  WHEN 'r3' THEN 'icjia - r3'
                                                  WHEN 'scan' THEN 'dfss - scan'
                                                  WHEN 'ryds' THEN 'idhs - ryds' END
)
SELECT *,
       CASE WHEN dc = 'service' AND bool_and(dc IS NOT NULL) OVER (PARTITION BY participant_id)
            THEN 'program' ELSE dc END AS discharged_client
FROM g
