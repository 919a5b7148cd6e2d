WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
g AS (
    SELECT archive_id, country,
        sum(CASE WHEN lrscale IS NULL THEN weight_cal ELSE 0 END) AS miss, sum(weight_cal) AS tot
    FROM harmonized GROUP BY archive_id, country
)
SELECT archive_id, country, CASE WHEN tot <> 0 THEN miss / tot END AS missing_share FROM g
