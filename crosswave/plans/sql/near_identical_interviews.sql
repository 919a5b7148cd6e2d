WITH
-- include: _coded_cells
country AS (SELECT DISTINCT archive_id, var_name FROM var_dictionary WHERE contains(var_label, 'ISO ')),
questions AS (SELECT archive_id, var_name FROM country UNION SELECT archive_id, var_name FROM value_labels),
asked AS (SELECT archive_id, count(*) AS m FROM questions GROUP BY archive_id),
people AS (
    SELECT archive_id, row_pos, row_number() OVER (PARTITION BY archive_id ORDER BY row_pos) AS caseid
    FROM (SELECT DISTINCT archive_id, row_pos FROM answer_cells)
),
counted AS (
    SELECT archive_id, row_pos FROM coded_cells JOIN questions USING (archive_id, var_name)
    WHERE value_code IS NOT NULL AND (archive_id, var_name) NOT IN (FROM country) GROUP BY ALL
),
sheets AS (
    SELECT archive_id, caseid, list(value_code ORDER BY var_name) AS sheet
    FROM counted JOIN people USING (archive_id, row_pos) JOIN questions USING (archive_id)
    LEFT JOIN coded_cells USING (archive_id, row_pos, var_name) GROUP BY ALL
),
pairs AS (
    SELECT a.archive_id, a.caseid, b.caseid AS other, m,
        len(list_filter(list_zip(a.sheet, b.sheet), lambda p: p[1] IS NOT DISTINCT FROM p[2])) AS same
    FROM sheets a JOIN sheets b ON a.archive_id = b.archive_id AND a.caseid <> b.caseid JOIN asked ON asked.archive_id = a.archive_id
)
SELECT archive_id, caseid, count(*) AS n_similar, arg_min(other, (-same, other)) AS closest_caseid, max(same) / any_value(m) AS share
FROM pairs WHERE same * 10 >= m * 9 GROUP BY archive_id, caseid
