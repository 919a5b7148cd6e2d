WITH
-- include: _dictionary
done AS (
    SELECT *, 'weight' AS target_var FROM d_dict
    WHERE var_label IN ('WEIGHT RESULT FROM TARGET', 'EUROPEAN WEIGHT', 'NATION WEIGHT', 'WEIGHT EUROPE')
)
SELECT archive_id, var_pos, var_name, var_label, target_var FROM done
