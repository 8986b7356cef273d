WITH g AS (SELECT x.*, trunc(trunc((((year(grant_start) * 12 + month(grant_start)) * 32 + day(grant_start)) - ((year(birth_date) * 12 + month(birth_date)) * 32 + day(birth_date))) / 32) / 12) AS grant_age FROM ${grant_cohort} x),
bands(label, lo, hi) AS (VALUES ('0-5', 0, 5), ('6-11', 6, 11), ('12-14', 12, 14),
                                ('15-17', 15, 17), ('18-25', 18, 25), ('26+', 26, 100000)),
labels(value) AS (VALUES ('0-5'), ('6-11'), ('12-14'), ('15-17'), ('18-25'), ('26+'), ('MISSING')),
aged AS (
    SELECT g.*, CASE WHEN g.birth_date IS NULL THEN 'MISSING' ELSE b.label END AS band
    FROM g LEFT JOIN bands b ON g.grant_age BETWEEN b.lo AND b.hi
)
SELECT 'race' AS category, race AS value,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'continuing') AS continuing,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'new') AS new,
       count(DISTINCT participant_id) FILTER (WHERE discharged_client IS NOT NULL) AS discharged
FROM g GROUP BY race
UNION ALL
SELECT 'gender', gender,
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'continuing'),
       count(DISTINCT participant_id) FILTER (WHERE new_client = 'new'),
       count(DISTINCT participant_id) FILTER (WHERE discharged_client IS NOT NULL)
FROM g GROUP BY gender
UNION ALL
SELECT 'age', l.value,
       count(DISTINCT a.participant_id) FILTER (WHERE a.new_client = 'continuing'),
       count(DISTINCT a.participant_id) FILTER (WHERE a.new_client = 'new'),
       count(DISTINCT a.participant_id) FILTER (WHERE a.discharged_client IS NOT NULL)
FROM labels l LEFT JOIN aged a ON a.band = l.value GROUP BY l.value
