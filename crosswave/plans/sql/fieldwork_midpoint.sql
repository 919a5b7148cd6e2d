WITH
-- include: _fieldwork
done AS (SELECT * FROM fieldwork)
SELECT archive_id, wave, timeframe, year, mid_survey FROM done
