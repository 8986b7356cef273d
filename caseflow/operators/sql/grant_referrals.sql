WITH g AS (
    SELECT participant_id, bool_or(new_client = 'new') AS has_new,
           bool_or(new_client = 'continuing') AS has_cont
    FROM ${grant_cohort} x GROUP BY participant_id
),
l AS (
    SELECT DISTINCT linkage_id, participant_id, linkage_type, internal_program, internal_external
    FROM linkages
    WHERE coalesce(lower(trim(client_initiated)), '') <> 'yes'
      AND linked_date BETWEEN ${t1} AND ${t2}
)
SELECT CASE WHEN ${by_internal_external} THEN l.internal_external
            ELSE coalesce(l.linkage_type, l.internal_program) END AS "group",
       count(DISTINCT l.linkage_id) FILTER (WHERE g.has_new) AS new_links,
       count(DISTINCT l.linkage_id) FILTER (WHERE g.has_cont) AS cont_links
FROM l JOIN g ON g.participant_id = l.participant_id
GROUP BY 1
