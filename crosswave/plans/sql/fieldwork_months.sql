WITH
-- include: _fieldwork
done AS (SELECT * FROM fieldwork)
SELECT archive_id, timeframe, month1, month2 FROM done
