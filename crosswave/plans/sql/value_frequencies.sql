WITH
-- include: _coded_cells
obs AS (
    SELECT archive_id, var_name, value_code, count(*) AS n
    FROM (SELECT DISTINCT ON (archive_id, row_pos, var_name) archive_id, row_pos, var_name, value_code
          FROM coded_cells)
    GROUP BY ALL
),
labs AS (
    SELECT DISTINCT ON (archive_id, var_name, value_code) archive_id, var_name, value_code, value_label
    FROM value_labels
    WHERE (archive_id, var_name) IN (SELECT (archive_id, var_name) FROM obs)
)
SELECT coalesce(o.archive_id, l.archive_id) AS archive_id, coalesce(o.var_name, l.var_name) AS var_name,
    coalesce(o.value_code, l.value_code) AS value_code, l.value_label, CAST(coalesce(o.n, 0) AS BIGINT) AS n
FROM obs o FULL JOIN labs l ON o.archive_id = l.archive_id AND o.var_name = l.var_name
    AND o.value_code = l.value_code
