SELECT var_label, CAST(count(DISTINCT archive_id) AS BIGINT) AS n_waves, min(archive_id) AS first_wave,
    max(archive_id) AS last_wave,
    CASE WHEN count(DISTINCT archive_id) >= 2 THEN 'repeated' ELSE 'one_off' END AS kind
FROM var_dictionary WHERE var_label IS NOT NULL GROUP BY var_label
