WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _trust
done AS (SELECT DISTINCT country, wave, year FROM harmonized_trust)
SELECT country, CAST(count(*) AS BIGINT) AS n FROM done GROUP BY country
