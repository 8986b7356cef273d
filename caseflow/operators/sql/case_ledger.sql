WITH c AS (
    SELECT * REPLACE (coalesce(case_start, arrest_date) AS case_start)
    FROM court_cases
    WHERE case_name IS NOT NULL AND case_id IS NOT NULL
      AND lower(case_name) NOT LIKE '%traffic%' AND lower(case_id) NOT LIKE '%tr%'
),
single AS (SELECT participant_id FROM ${stint_counts} s WHERE stint_count = 1),
kept AS (
    SELECT * FROM c
    WHERE participant_id IN (SELECT participant_id FROM single)
       OR EXISTS (
            SELECT 1 FROM programs p
            WHERE p.participant_id = c.participant_id
              AND coalesce(lower(trim(p.program_type)) NOT IN ('rjcc', 'community navigation'), TRUE)
              AND (c.case_start IS NULL OR c.case_start >= p.program_start - INTERVAL 59 DAY)
              AND (c.case_end IS NULL OR c.case_end > p.program_start)
              AND (p.program_end IS NULL OR p.program_end > c.case_start))
),
ranked AS (
    SELECT *,
           CASE lower(trim(class_prior_to_trial_plea)) WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2
                WHEN 'felony 2' THEN 3 WHEN 'felony 3' THEN 4 WHEN 'felony 4' THEN 5
                WHEN 'misdemeanor a' THEN 6 ELSE 10 END AS r_prior,
           CASE lower(trim(class_after_trial_plea)) WHEN 'felony x' THEN 1 WHEN 'felony 1' THEN 2
                WHEN 'felony 2' THEN 3 WHEN 'felony 3' THEN 4 WHEN 'felony 4' THEN 5
                WHEN 'misdemeanor a' THEN 6 ELSE 10 END AS r_post
    FROM kept
)
SELECT * EXCLUDE (r_prior, r_post),
       CASE WHEN lower(class_prior_to_trial_plea) LIKE 'felony%' THEN 'Felony'
            WHEN lower(class_prior_to_trial_plea) LIKE 'misdemeanor%' THEN 'Misdemeanor'
            ELSE 'Missing' END AS class_type,
       CASE WHEN class_prior_to_trial_plea IS NULL THEN 'missing'
            WHEN class_after_trial_plea IS NULL THEN 'missing post'
            WHEN r_prior < r_post THEN 'reduced'
            WHEN r_prior > r_post THEN 'increased'
            ELSE 'remained' END AS fel_reduction
FROM ranked
