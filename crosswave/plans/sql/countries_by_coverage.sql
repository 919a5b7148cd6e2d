WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _trust
per AS (SELECT country, CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT country, wave, year FROM harmonized_trust)
        GROUP BY country)
SELECT country, n, CAST(row_number() OVER (ORDER BY n, country NULLS LAST) AS INTEGER) AS pos FROM per
