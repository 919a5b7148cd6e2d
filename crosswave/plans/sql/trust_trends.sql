WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _trust
done AS (SELECT * FROM harmonized_trust WHERE year >= 2004)
SELECT country, archive_id, year, var, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean
FROM done GROUP BY country, archive_id, year, var
