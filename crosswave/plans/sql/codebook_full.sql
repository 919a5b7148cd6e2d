WITH
-- include: _coded_cells
-- include: _fieldwork
cb_cells AS (SELECT * FROM coded_cells),
cb_labels AS (SELECT DISTINCT ON (archive_id, var_name) archive_id, var_name, var_label FROM var_dictionary),
-- include: _codebook
done AS (SELECT * FROM codebook)
SELECT d.archive_id, f.wave, f.year, f.mid_survey, d.var_name, d.var_label, d.npos, d.value, d.value_code, d.n,
    d.value_n
FROM done d LEFT JOIN fieldwork f USING (archive_id)
