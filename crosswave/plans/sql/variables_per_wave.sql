SELECT archive_id, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT var_name) AS BIGINT) AS n_vars
FROM var_dictionary GROUP BY archive_id
