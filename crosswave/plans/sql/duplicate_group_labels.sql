SELECT archive_id, var_label, CAST(count(DISTINCT var_group) AS BIGINT) AS n_groups,
    list_sort(list(DISTINCT var_group)) AS var_groups
FROM variable_groups GROUP BY archive_id, var_label HAVING count(DISTINCT var_group) >= 2
