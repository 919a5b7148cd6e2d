WITH
-- include: _dictionary
done AS (SELECT *, 'country' AS target_var FROM d_dict WHERE contains(var_label, 'ISO '))
SELECT archive_id, var_pos, var_name, var_label, target_var FROM done
