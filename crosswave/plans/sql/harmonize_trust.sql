WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _trust
done AS (SELECT * FROM harmonized_trust)
SELECT archive_id, caseid, country, var, value, year, wave FROM done
