-- Answers that count, and each respondent's country.
iv_dict AS (SELECT DISTINCT archive_id, var_pos, var_name, var_label FROM var_dictionary),
iv_country AS (SELECT archive_id, arg_min(var_name, var_pos) AS var_name FROM iv_dict WHERE contains(var_label, 'ISO ') GROUP BY archive_id),
iv_people AS (
    SELECT archive_id, row_pos, max(CASE WHEN k.archive_id IS NOT NULL THEN value_code END) AS country
    FROM coded_cells LEFT JOIN iv_country k USING (archive_id, var_name) GROUP BY ALL
),
iv_answers AS (
    SELECT archive_id, row_pos, var_name, value_code FROM coded_cells ANTI JOIN missing_codes USING (archive_id, var_name, value_code)
    WHERE value_code IS NOT NULL
),
