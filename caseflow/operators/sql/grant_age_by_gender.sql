WITH g AS (SELECT x.*, trunc(trunc((((year(grant_start) * 12 + month(grant_start)) * 32 + day(grant_start)) - ((year(birth_date) * 12 + month(birth_date)) * 32 + day(birth_date))) / 32) / 12) AS grant_age FROM ${grant_cohort} x WHERE new_client = 'new'),
bands(label, lo, hi) AS (VALUES ('13 and Under', -100000, 13), ('14-15', 14, 15), ('16-17', 16, 17), ('18-20', 18, 20), ('21-24', 21, 24), ('25+', 25, 100000)),
labels(label) AS (VALUES ('13 and Under'), ('14-15'), ('16-17'), ('18-20'), ('21-24'), ('25+'), ('MISSING')),
aged AS (
    SELECT g.*, CASE WHEN g.grant_age IS NULL THEN 'MISSING' ELSE b.label END AS band
    FROM g LEFT JOIN bands b ON g.grant_age BETWEEN b.lo AND b.hi
)
SELECT l.label AS age_range, count(DISTINCT a.participant_id) FILTER (WHERE lower(trim(a.gender)) = 'male') AS male, count(DISTINCT a.participant_id) FILTER (WHERE lower(trim(a.gender)) = 'female') AS female, count(DISTINCT a.participant_id) FILTER (WHERE lower(trim(a.gender)) NOT IN ('male', 'female')) AS other, count(DISTINCT a.participant_id) FILTER (WHERE a.participant_id IS NOT NULL AND a.gender IS NULL) AS missing
FROM labels l LEFT JOIN aged a ON a.band = l.label GROUP BY l.label
