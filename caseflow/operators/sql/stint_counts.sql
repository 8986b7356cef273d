WITH p AS (
    SELECT participant_id, program_start,
           lag(program_end) OVER (PARTITION BY participant_id
                                  ORDER BY program_start, program_id) AS prev_end
    FROM programs WHERE program_start IS NOT NULL
)
SELECT participant_id, 1 + count(*) FILTER (WHERE program_start > prev_end) AS stint_count
FROM p GROUP BY participant_id
