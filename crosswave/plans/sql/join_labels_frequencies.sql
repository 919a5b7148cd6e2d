WITH
-- include: _coded_cells
cb_cells AS (SELECT * FROM coded_cells),
cb_labels AS (
    SELECT DISTINCT ON (archive_id, var_name) archive_id, var_name, var_label FROM var_dictionary
    WHERE archive_id IN (SELECT DISTINCT archive_id FROM answer_cells)
),
-- include: _codebook
done AS (SELECT * FROM codebook)
SELECT archive_id, var_name, var_label, npos, value, value_code, n, value_n FROM done
