-- Distinct dictionary rows.
d_dict AS (SELECT DISTINCT archive_id, var_pos, var_name, var_label FROM var_dictionary),
