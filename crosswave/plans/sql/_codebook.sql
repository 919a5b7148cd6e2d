-- Codebook rows of the cells in cb_cells, labelled from cb_labels (both defined before this).
cb_obs AS (
    SELECT archive_id, var_name, value_code, count(*) AS n
    FROM (SELECT DISTINCT ON (archive_id, row_pos, var_name) archive_id, row_pos, var_name, value_code FROM cb_cells)
    GROUP BY ALL
),
cb_labs AS (
    SELECT DISTINCT ON (archive_id, var_name, value_code) archive_id, var_name, value_code, value_label
    FROM value_labels WHERE (archive_id, var_name) IN (SELECT (archive_id, var_name) FROM cb_obs)
),
cb_freq AS (
    SELECT coalesce(o.archive_id, l.archive_id) AS archive_id, coalesce(o.var_name, l.var_name) AS var_name,
        coalesce(o.value_code, l.value_code) AS value_code, l.value_label, coalesce(o.n, 0) AS n
    FROM cb_obs o FULL JOIN cb_labs l
        ON o.archive_id = l.archive_id AND o.var_name = l.var_name AND o.value_code = l.value_code
),
cb_kept AS (
    SELECT * FROM cb_freq
    WHERE (archive_id, var_name) IN (
        SELECT (archive_id, var_name) FROM cb_freq GROUP BY archive_id, var_name HAVING count(*) < 1000)
),
cb_levels AS (
    SELECT archive_id, var_name, value_code, CAST(n AS BIGINT) AS n,
        CAST(row_number() OVER (PARTITION BY archive_id, var_name ORDER BY
            CASE WHEN num IS NOT NULL THEN 0 WHEN value_code IS NOT NULL THEN 1 ELSE 2 END, num, value_code)
            AS INTEGER) AS npos,
        value,
        coalesce(value, 'NA') || ': ' || CAST(n AS VARCHAR) AS value_n
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(value_code, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 THEN CAST(trim(value_code) AS DOUBLE) END AS num,
            CASE WHEN value_code IS NULL THEN NULL
                 WHEN value_label IS NOT NULL THEN '[' || value_code || '] ' || value_label
                 ELSE value_code END AS value
        FROM cb_kept
    )
),
codebook AS (
    SELECT coalesce(l.archive_id, v.archive_id) AS archive_id, coalesce(l.var_name, v.var_name) AS var_name,
        l.var_label, v.npos, v.value, v.value_code, v.n, v.value_n
    FROM cb_labels l FULL JOIN cb_levels v ON l.archive_id = v.archive_id AND l.var_name = v.var_name
),
