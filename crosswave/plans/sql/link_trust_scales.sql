WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _trust
answers AS (
    SELECT h.*, CASE WHEN archive_id IN (FROM tr_shift) THEN 9 WHEN archive_id IN (FROM tr_reverse) THEN 3 END AS top
    FROM harmonized_trust h WHERE value IS NOT NULL
),
valid AS (SELECT * FROM answers WHERE top IS NULL OR (value BETWEEN 0 AND top AND value = floor(value))),
asked AS (SELECT DISTINCT archive_id, year, country, var, top FROM valid WHERE year IS NOT NULL AND country <> ''),
reference AS (
    SELECT a.archive_id, a.var, arg_min(b.archive_id, (abs(a.year - b.year), b.archive_id)) AS reference_wave
    FROM asked a JOIN asked b USING (country, var) WHERE a.top IS NOT NULL AND b.top IS NULL GROUP BY ALL
),
common AS (
    SELECT r.archive_id, r.var, r.reference_wave, a.country FROM reference r JOIN asked a USING (archive_id, var)
    JOIN asked b ON b.archive_id = r.reference_wave AND b.var = r.var AND b.country = a.country
),
zero AS (
    SELECT c.archive_id, c.var, avg(CASE WHEN v.value = 0 THEN 1.0 ELSE 0.0 END) AS p0
    FROM common c JOIN valid v ON v.archive_id = c.reference_wave AND v.var = c.var AND v.country = c.country GROUP BY ALL
),
counts AS (SELECT archive_id, var, value, count(*) AS own FROM valid JOIN common USING (archive_id, var, country) GROUP BY ALL),
spans AS (
    SELECT archive_id, var, value, own / sum(own) OVER w AS width,
        sum(own) OVER (PARTITION BY archive_id, var ORDER BY value) / sum(own) OVER w AS upto
    FROM counts WINDOW w AS (PARTITION BY archive_id, var)
)
SELECT v.archive_id, v.var, v.value, count(*) AS n, any_value(r.reference_wave) AS reference_wave,
    any_value(CASE WHEN v.top IS NULL THEN v.value
        WHEN z.p0 IS NOT NULL AND s.width IS NOT NULL THEN round(least(1, greatest(0, (s.upto - greatest(s.upto - s.width, z.p0)) / s.width)), 6) END) AS linked
FROM valid v LEFT JOIN reference r USING (archive_id, var) LEFT JOIN zero z USING (archive_id, var) LEFT JOIN spans s USING (archive_id, var, value)
GROUP BY v.archive_id, v.var, v.value
