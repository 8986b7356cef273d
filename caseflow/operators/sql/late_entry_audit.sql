WITH s AS (
    SELECT DISTINCT *, CAST(entered_at AS DATE) - session_date AS lag_days
    FROM case_sessions WHERE session_date IS NOT NULL
),
l AS (
    SELECT DISTINCT linkage_id, participant_id, linked_date,
           CAST(entered_at AS DATE) - linked_date AS lag_days
    FROM linkages WHERE linked_date IS NOT NULL
)
SELECT 'session' AS source, participant_id, CAST(date_trunc('month', session_date) AS DATE) AS month,
       count(*) AS late_rows, max(lag_days) AS max_lag_days
FROM s WHERE lag_days > ${lag_days} GROUP BY participant_id, date_trunc('month', session_date)
UNION ALL
SELECT 'linkage', participant_id, CAST(date_trunc('month', linked_date) AS DATE),
       count(DISTINCT linkage_id), max(lag_days)
FROM l WHERE lag_days > ${lag_days} GROUP BY participant_id, date_trunc('month', linked_date)
