WITH c AS (SELECT * FROM ${period_cohort} x),
spell AS (
    SELECT lower(trim(program_type)) AS k, min(trim(program_type)) AS shown
    FROM c WHERE program_type IS NOT NULL GROUP BY 1
),
per AS (
    SELECT participant_id, string_agg(s.shown, ', ' ORDER BY s.k) AS prog
    FROM (SELECT DISTINCT participant_id, lower(trim(program_type)) AS k FROM c) d
    LEFT JOIN spell s ON s.k = d.k
    GROUP BY participant_id
)
SELECT prog, count(*) AS count FROM per GROUP BY prog
