WITH
-- include: _coded_cells
saved AS (SELECT DISTINCT *, true AS was FROM stored_crosswalk),
vars AS (SELECT DISTINCT archive_id, var_name FROM saved),
used AS (
    SELECT archive_id, var_name, value_code, count(DISTINCT row_pos) AS n
    FROM coded_cells SEMI JOIN vars USING (archive_id, var_name) WHERE value_code IS NOT NULL GROUP BY ALL
),
labs AS (SELECT DISTINCT * FROM value_labels SEMI JOIN vars USING (archive_id, var_name)),
levels AS (
    SELECT archive_id, var_name, value_code, value_label, coalesce(n, 0) AS n
    FROM used FULL JOIN labs USING (archive_id, var_name, value_code)
)
SELECT archive_id, var_name, value_code,
    CASE WHEN was IS NULL THEN 'appeared' WHEN l.n IS NULL THEN 'vanished' ELSE 'relabelled' END AS change,
    s.value_label AS stored_label, l.value_label AS current_label, target_var, target_value, coalesce(l.n, 0) AS n
FROM levels l FULL JOIN saved s USING (archive_id, var_name, value_code)
WHERE was IS NULL OR l.n IS NULL OR s.value_label IS DISTINCT FROM l.value_label
