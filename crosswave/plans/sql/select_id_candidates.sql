WITH
-- include: _dictionary
done AS (
    SELECT *, 'id' AS target_var FROM d_dict
    WHERE regexp_matches(lower(var_label), 'id serial number|respondent id|unique case id|unique id|serial case id')
      AND (regexp_matches(lower(var_name), '^(v|uniqid|unique_id)') OR var_name = 'caseid')
)
SELECT archive_id, var_pos, var_name, var_label, target_var FROM done
