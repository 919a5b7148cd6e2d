WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _interviews
-- include: _trust_items
labelled AS (SELECT DISTINCT archive_id, var_name FROM value_labels),
asked AS (SELECT archive_id, count(*) AS m FROM labelled GROUP BY archive_id),
answered AS (SELECT archive_id, row_pos, count(*) AS a FROM iv_answers JOIN labelled USING (archive_id, var_name) GROUP BY ALL),
items AS (SELECT archive_id, count(*) AS k FROM tr_items GROUP BY archive_id),
straight AS (
    SELECT archive_id, row_pos FROM coded_cells JOIN tr_items USING (archive_id, var_name) JOIN items USING (archive_id)
    WHERE k >= 5 GROUP BY archive_id, row_pos, k HAVING count(value_code) = k AND min(value_code) = max(value_code)
),
duration_vars AS (
    SELECT archive_id, arg_min(var_name, var_pos) AS var_name FROM iv_dict WHERE var_label = 'INTERVIEW DURATION MINUTES' GROUP BY archive_id
),
minutes AS (SELECT archive_id, row_pos, num_code AS m FROM coded_cells JOIN duration_vars USING (archive_id, var_name) WHERE NOT isnan(num_code)),
id_vars AS (
    SELECT archive_id, arg_min(var_name, var_pos) AS var_name FROM iv_dict
    WHERE regexp_matches(lower(var_label), 'id serial number|respondent id|unique case id|unique id|serial case id')
      AND (regexp_matches(lower(var_name), '^(v|uniqid|unique_id)') OR var_name = 'caseid')
    GROUP BY archive_id
),
ids AS (
    SELECT archive_id, row_pos, count(*) OVER (PARTITION BY archive_id, value_code) AS owners
    FROM coded_cells JOIN id_vars USING (archive_id, var_name) WHERE value_code IS NOT NULL
),
people AS (
    SELECT p.*, coalesce(a, 0) AS a, asked.m AS asked, s.row_pos IS NOT NULL AS straight, coalesce(owners > 1, false) AS shared, minutes.m AS minutes,
        median(minutes.m) OVER (PARTITION BY p.archive_id, p.country) AS usual
    FROM iv_people p LEFT JOIN answered USING (archive_id, row_pos) LEFT JOIN asked USING (archive_id)
    LEFT JOIN straight s USING (archive_id, row_pos) LEFT JOIN ids USING (archive_id, row_pos) LEFT JOIN minutes USING (archive_id, row_pos)
)
SELECT archive_id, country, count(*) AS n, 1 - sum(a) / sum(asked) AS missing_share, count_if(straight) AS n_straight,
    count(*) FILTER (WHERE minutes < usual / 2) AS n_fast, count_if(shared) AS n_shared_id
FROM people GROUP BY archive_id, country
