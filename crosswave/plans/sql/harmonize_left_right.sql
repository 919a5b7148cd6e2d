WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
done AS (SELECT * FROM harmonized)
SELECT archive_id, caseid, id, weight, country, lrscale, year, wave, mid_survey, timeframe, weight_cal FROM done
