WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _interviews
answered AS (
    SELECT DISTINCT var_label, archive_id, row_pos, country
    FROM iv_answers JOIN iv_dict USING (archive_id, var_name) JOIN iv_people USING (archive_id, row_pos) WHERE var_label IS NOT NULL
),
covered AS (
    SELECT var_label, country, count(*) AS n, list_sort(list(DISTINCT archive_id)) AS waves, min(year) AS first_year, max(year) AS last_year
    FROM answered LEFT JOIN fieldwork USING (archive_id) GROUP BY ALL
),
present AS (SELECT country, list_sort(list(DISTINCT archive_id)) AS waves FROM iv_people GROUP BY country)
SELECT c.var_label, c.country, c.n, c.waves,
    list_filter(p.waves, lambda w: w > c.waves[1] AND w < c.waves[-1] AND NOT list_contains(c.waves, w)) AS gaps, c.first_year, c.last_year
FROM covered c JOIN present p ON p.country IS NOT DISTINCT FROM c.country
