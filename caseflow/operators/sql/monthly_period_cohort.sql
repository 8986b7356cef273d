WITH months AS (
    SELECT strftime(m, '%B %Y') AS period, greatest(CAST(m AS DATE), ${start}) AS t1,
           least(CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), ${end}) AS t2
    FROM generate_series(CAST(date_trunc('month', ${start}) AS TIMESTAMP),
                         CAST(${end} AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
)
SELECT m.period, sp.participant_id, sp.program_id, sp.service_id,
       CASE WHEN (sp.grant_start IS NULL OR sp.grant_start <= m.t2)
             AND (sp.grant_end IS NULL OR sp.grant_end >= m.t1) THEN sp.grant_id END AS grant_id,
       sp.program_type, sp.service_type,
       CASE WHEN (sp.grant_start IS NULL OR sp.grant_start <= m.t2)
             AND (sp.grant_end IS NULL OR sp.grant_end >= m.t1) THEN sp.grant_type END AS grant_type
FROM ${episode_spine} sp
JOIN participants pa ON pa.participant_id = sp.participant_id
JOIN months m
  ON (sp.program_start IS NULL OR sp.program_start <= m.t2)
 AND (sp.program_end IS NULL OR sp.program_end >= m.t1)
 AND (sp.service_start IS NULL OR sp.service_start <= m.t2)
 AND (sp.service_end IS NULL OR sp.service_end >= m.t1)
WHERE sp.service_id IS NOT NULL
