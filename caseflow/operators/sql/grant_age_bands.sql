WITH g AS (SELECT x.*, trunc(trunc((((year(grant_start) * 12 + month(grant_start)) * 32 + day(grant_start)) - ((year(birth_date) * 12 + month(birth_date)) * 32 + day(birth_date))) / 32) / 12) AS grant_age FROM ${grant_cohort} x),
bands(label, lo, hi, cvi) AS (VALUES ('11-13', 11, 13, FALSE), ('14-17', 14, 17, FALSE),
    ('18-24', 18, 24, FALSE), ('25+', 25, 100000, FALSE), ('Under 18', -100000, 17, TRUE),
    ('18-24', 18, 24, TRUE), ('25+', 25, 100000, TRUE)),
chosen AS (SELECT label, lo, hi FROM bands WHERE cvi = ${cvi}),
labels AS (SELECT label FROM chosen UNION SELECT 'MISSING'),
aged AS (
    SELECT g.*, CASE WHEN g.birth_date IS NULL THEN 'MISSING' ELSE b.label END AS band
    FROM g LEFT JOIN chosen b ON g.grant_age BETWEEN b.lo AND b.hi
)
SELECT l.label AS age_range, count(DISTINCT a.participant_id) FILTER (WHERE a.new_client = 'new') AS new, count(DISTINCT a.participant_id) FILTER (WHERE a.new_client = 'continuing') AS continuing
FROM labels l LEFT JOIN aged a ON a.band = l.label GROUP BY l.label
