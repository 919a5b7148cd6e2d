WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
number AS (SELECT '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*' AS pattern),
placed AS (
    SELECT archive_id, caseid, var_name, lr_code AS code,
        CASE WHEN regexp_full_match(lr_code, pattern) AND TRY_CAST(trim(lr_code) AS DOUBLE) <= 10 THEN lr_code END AS target_value
    FROM lr_numbered JOIN lr_targets USING (archive_id), number
)
SELECT archive_id, caseid, var_name, country AS value_code, 'country' AS target_var, country AS target_value, 'valid' AS status
FROM lr_numbered JOIN lr_country_vars USING (archive_id) WHERE country IS NOT NULL
UNION ALL
SELECT archive_id, caseid, var_name, code, 'lrscale', target_value, CASE WHEN target_value IS NULL THEN 'missing' ELSE 'valid' END
FROM placed WHERE code IS NOT NULL
