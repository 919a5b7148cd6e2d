WITH
g AS (SELECT DISTINCT archive_id, var_group, var_label FROM variable_groups),
n AS (
    SELECT archive_id, var_label, count(DISTINCT var_name) AS n FROM var_dictionary
    WHERE var_label IS NOT NULL GROUP BY ALL
)
SELECT g.archive_id, g.var_group, g.var_label, w.wave, coalesce(n.n, 0) > 0 AS in_dictionary,
    CAST(coalesce(n.n, 0) AS BIGINT) AS n_vars
FROM g LEFT JOIN wave_metadata w USING (archive_id) LEFT JOIN n USING (archive_id, var_label)
