WITH latest AS (
    SELECT participant_id, arg_max(stint_start, stint_num) AS stint_start
    FROM ${stint_spans} s GROUP BY participant_id
),
l AS (
    SELECT DISTINCT ON (linkage_id) * FROM linkages
),
rows AS (
    SELECT l.*, trim(coalesce(l.linkage_type, 'Internal: ' || l.internal_program)) AS grp
    FROM l JOIN latest ON latest.participant_id = l.participant_id
    WHERE l.participant_id IN (SELECT participant_id FROM ${period_cohort} c)
      AND l.linked_date <= ${t2}
      AND (l.linked_date >= latest.stint_start OR l.start_date >= latest.stint_start)
      AND coalesce(lower(trim(l.client_initiated)), '') <> 'yes'
      AND (NOT ${timeframe} OR l.linked_date BETWEEN ${t1} AND ${t2})
)
SELECT grp AS "group",
       CASE WHEN ${distinct_clients} THEN count(DISTINCT participant_id)
            ELSE count(DISTINCT linkage_id) END AS count
FROM rows GROUP BY grp
