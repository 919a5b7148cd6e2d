WITH
-- include: _coded_cells
country AS (SELECT DISTINCT archive_id, var_name FROM var_dictionary WHERE contains(var_label, 'ISO ')),
questions AS (SELECT archive_id, var_name FROM country UNION SELECT archive_id, var_name FROM value_labels),
people AS (
    SELECT archive_id, row_pos, row_number() OVER (PARTITION BY archive_id ORDER BY row_pos) AS caseid
    FROM (SELECT DISTINCT archive_id, row_pos FROM answer_cells)
),
sheets AS (
    SELECT archive_id, row_pos, list((var_name, value_code) ORDER BY var_name) AS sheet
    FROM coded_cells SEMI JOIN questions USING (archive_id, var_name) WHERE value_code IS NOT NULL GROUP BY ALL
    HAVING bool_or((archive_id, var_name) NOT IN (FROM country))
),
alike AS (
    SELECT archive_id, caseid, min(caseid) OVER same AS first_caseid, count(*) OVER same AS n_alike
    FROM sheets JOIN people USING (archive_id, row_pos) WINDOW same AS (PARTITION BY archive_id, sheet)
)
SELECT * FROM alike WHERE n_alike > 1
