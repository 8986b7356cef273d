WITH g AS (SELECT x.*, trunc(trunc((((year(grant_start) * 12 + month(grant_start)) * 32 + day(grant_start)) - ((year(birth_date) * 12 + month(birth_date)) * 32 + day(birth_date))) / 32) / 12) AS grant_age FROM ${grant_cohort} x WHERE new_client = 'new'),
bands(label, lo, hi) AS (VALUES ('0-10', 0, 10), ('11-13', 11, 13), ('14-17', 14, 17), ('18-21', 18, 21), ('22+', 22, 100000)),
labels(label) AS (VALUES ('0-10'), ('11-13'), ('14-17'), ('18-21'), ('22+'), ('MISSING')),
aged AS (
    SELECT g.*, CASE WHEN g.grant_age IS NULL THEN 'MISSING' ELSE b.label END AS band
    FROM g LEFT JOIN bands b ON g.grant_age BETWEEN b.lo AND b.hi
)
SELECT l.label AS age_group, count(DISTINCT a.participant_id) AS count
FROM labels l LEFT JOIN aged a ON a.band = l.label GROUP BY l.label
