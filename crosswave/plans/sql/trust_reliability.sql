WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _trust
answered AS (SELECT archive_id, coalesce('+' || country, '') AS land, country, caseid, var, value FROM harmonized_trust WHERE value IS NOT NULL),
items AS (SELECT DISTINCT archive_id, land, country, var FROM answered),
sizes AS (SELECT archive_id, land, count(*) AS n_items FROM items GROUP BY ALL),
complete AS (
    SELECT archive_id, land, caseid, sum(value) AS total FROM answered JOIN sizes USING (archive_id, land)
    GROUP BY archive_id, land, caseid, n_items HAVING count(*) = n_items
),
moments AS (
    SELECT archive_id, land, var, count(*) AS n, var_pop(value) AS item, var_pop(total) AS whole, var_pop(total - value) AS without
    FROM complete JOIN answered USING (archive_id, land, caseid) GROUP BY ALL
),
together AS (SELECT archive_id, land, sum(item) AS items FROM moments GROUP BY ALL)
SELECT i.archive_id, i.country, i.var, n_items, coalesce(n, 0) AS n,
    CASE WHEN n_items >= 2 AND whole > 1e-12 THEN n_items / (n_items - 1) * (1 - t.items / whole) END AS alpha,
    CASE WHEN n_items >= 3 AND without > 1e-12 THEN (n_items - 1) / (n_items - 2) * (1 - (t.items - item) / without) END AS alpha_without
FROM items i JOIN sizes USING (archive_id, land) LEFT JOIN moments USING (archive_id, land, var) LEFT JOIN together t USING (archive_id, land)
