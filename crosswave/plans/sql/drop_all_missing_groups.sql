WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
done AS (SELECT * FROM harmonized)
SELECT archive_id, country, CAST(count(lrscale) AS BIGINT) AS n_valid
FROM done GROUP BY archive_id, country HAVING count(lrscale) > 0
