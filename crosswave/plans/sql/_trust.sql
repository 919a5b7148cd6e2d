-- The harmonized trust table, straight from the rules (no crosswalk table).
-- include: _trust_items
tr_waves AS (SELECT DISTINCT archive_id FROM tr_items),
tr_country AS (
    SELECT archive_id, var_name FROM tr_dict
    WHERE contains(var_label, 'ISO ') AND archive_id IN (SELECT archive_id FROM tr_waves)
),
tr_shift AS (SELECT DISTINCT archive_id FROM tr_items WHERE ends_with(var_label, '(10PSCALE)')),
tr_reverse AS (
    SELECT DISTINCT archive_id FROM (
        SELECT v.archive_id, v.var_name, list_sort(list(DISTINCT v.value_code)) AS codes
        FROM value_labels v JOIN tr_items i USING (archive_id, var_name)
        GROUP BY v.archive_id, v.var_name
    ) WHERE codes = ['1', '2', '3', '4', '5']
),
tr_labels AS (SELECT DISTINCT ON (archive_id, var_name, value_code) * FROM value_labels),
tr_cells AS (
    SELECT DISTINCT ON (c.archive_id, c.row_pos, c.var_name) c.archive_id, c.row_pos, c.var_name, c.value_code,
        i.target_var
    FROM coded_cells c JOIN tr_items i USING (archive_id, var_name)
),
tr_recoded AS (
    SELECT c.*, CASE
        WHEN c.value_code IS NULL THEN NULL
        WHEN regexp_matches(CASE WHEN l.value_label IS NOT NULL THEN '[' || c.value_code || '] ' || l.value_label
                                 ELSE c.value_code END, 'know|DK|NA|Inap') THEN NULL
        WHEN c.archive_id IN (SELECT archive_id FROM tr_shift) THEN
            CASE WHEN c.value_code IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10')
                 THEN CAST(CAST(c.value_code AS INTEGER) - 1 AS VARCHAR) ELSE c.value_code END
        WHEN c.archive_id IN (SELECT archive_id FROM tr_reverse) THEN
            CASE c.value_code WHEN '1' THEN '3' WHEN '2' THEN '2' WHEN '3' THEN '1' WHEN '4' THEN '0'
                 ELSE c.value_code END
        ELSE CASE c.value_code WHEN '1' THEN '1' WHEN '2' THEN '0' END
    END AS target_value
    FROM tr_cells c LEFT JOIN tr_labels l USING (archive_id, var_name, value_code)
),
tr_country_cells AS (
    SELECT DISTINCT ON (c.archive_id, c.row_pos) c.archive_id, c.row_pos, c.value_code AS country
    FROM coded_cells c JOIN tr_country k USING (archive_id, var_name)
),
tr_people AS (
    SELECT archive_id, row_pos,
        CAST(row_number() OVER (PARTITION BY archive_id ORDER BY row_pos) AS BIGINT) AS caseid
    FROM (SELECT DISTINCT archive_id, row_pos FROM answer_cells WHERE archive_id IN (SELECT archive_id FROM tr_waves))
),
tr_answering AS (
    SELECT DISTINCT archive_id, row_pos FROM tr_cells WHERE value_code IS NOT NULL
    UNION SELECT DISTINCT archive_id, row_pos FROM tr_country_cells WHERE country IS NOT NULL
),
tr_targets AS (SELECT DISTINCT archive_id, target_var FROM tr_cells WHERE value_code IS NOT NULL),
harmonized_trust AS (
    SELECT p.archive_id, p.caseid, k.country, t.target_var AS var, CAST(r.target_value AS DOUBLE) AS value,
        f.year, f.wave
    FROM tr_people p
    JOIN tr_answering a USING (archive_id, row_pos)
    JOIN tr_targets t ON t.archive_id = p.archive_id
    LEFT JOIN tr_country_cells k ON k.archive_id = p.archive_id AND k.row_pos = p.row_pos
    LEFT JOIN tr_recoded r ON r.archive_id = p.archive_id AND r.row_pos = p.row_pos AND r.target_var = t.target_var
    LEFT JOIN fieldwork f ON f.archive_id = p.archive_id
),
