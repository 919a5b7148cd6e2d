-- Distinct answer cells with their canonical code: text as is, whole numbers
-- without a decimal point, other numbers in shortest form, NaN as null.
coded_cells AS (
    SELECT archive_id, row_pos, var_name, num_code, str_code,
        CASE
            WHEN str_code IS NOT NULL THEN str_code
            WHEN num_code IS NULL OR isnan(num_code) THEN NULL
            WHEN isinf(num_code) THEN CASE WHEN num_code > 0 THEN 'inf' ELSE '-inf' END
            WHEN num_code = trunc(num_code) AND abs(num_code) < 1e38
                THEN CAST(CAST(num_code AS HUGEINT) AS VARCHAR)
            ELSE CAST(num_code AS VARCHAR)
        END AS value_code
    FROM (SELECT DISTINCT archive_id, row_pos, var_name, num_code, str_code FROM answer_cells)
),
