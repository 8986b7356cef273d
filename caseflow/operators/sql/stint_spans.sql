WITH p AS (
    SELECT participant_id, program_id, program_start, program_end,
           lag(program_end) OVER (PARTITION BY participant_id
                                  ORDER BY program_start, program_id) AS prev_end
    FROM programs WHERE program_start IS NOT NULL
),
n AS (
    SELECT *, sum(CASE WHEN prev_end IS NOT NULL AND prev_end >= program_start THEN 0 ELSE 1 END)
              OVER (PARTITION BY participant_id ORDER BY program_start, program_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_num
    FROM p
)
SELECT participant_id, CAST(stint_num AS BIGINT) AS stint_num, min(program_start) AS stint_start,
       max(program_end) AS stint_end
FROM n GROUP BY participant_id, stint_num
