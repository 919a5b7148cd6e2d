WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
done AS (SELECT * FROM harmonized)
SELECT archive_id, country, CAST(count(*) AS BIGINT) AS n, avg(weight_cal) AS mean_weight_cal
FROM done GROUP BY archive_id, country
