WITH
-- include: _dictionary
cands AS (
    SELECT *, 'weight' AS target_var FROM d_dict
    WHERE var_label IN ('WEIGHT RESULT FROM TARGET', 'EUROPEAN WEIGHT', 'NATION WEIGHT', 'WEIGHT EUROPE')
    UNION ALL
    SELECT *, 'id' AS target_var FROM d_dict
    WHERE regexp_matches(lower(var_label), 'id serial number|respondent id|unique case id|unique id|serial case id')
      AND (regexp_matches(lower(var_name), '^(v|uniqid|unique_id)') OR var_name = 'caseid')
),
firsts AS (SELECT archive_id, target_var, arg_min(var_name, var_pos) AS var_name FROM cands GROUP BY ALL)
SELECT c.archive_id, c.var_pos, c.var_name, c.var_label, c.target_var
FROM cands c JOIN firsts f USING (archive_id, target_var, var_name)
