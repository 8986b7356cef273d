WITH months AS (
    SELECT DISTINCT strftime(m, '%B %Y') AS period
    FROM generate_series(CAST(date_trunc('month', ${start}) AS TIMESTAMP),
                         CAST(${end} AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
),
c AS (SELECT * FROM ${monthly_period_cohort} x)
SELECT period, program_type, count(DISTINCT participant_id) AS count
FROM c GROUP BY period, program_type
UNION ALL
SELECT m.period, 'TOTAL', count(DISTINCT c.participant_id)
FROM months m LEFT JOIN c ON c.period = m.period GROUP BY m.period
