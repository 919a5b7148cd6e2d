WITH
-- include: _fieldwork
-- include: _trust_items
done AS (SELECT * FROM tr_items)
SELECT target_var, CAST(count(DISTINCT (archive_id, var_name)) AS BIGINT) AS n,
    CAST(count(DISTINCT archive_id) AS BIGINT) AS n_waves
FROM done GROUP BY target_var
