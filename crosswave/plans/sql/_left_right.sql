-- The left-right harmonized table, straight from the rules (no crosswalk).
lr_dict AS (SELECT DISTINCT archive_id, var_pos, var_name, var_label FROM var_dictionary),
lr_iso_waves AS (SELECT DISTINCT archive_id FROM lr_dict WHERE contains(var_label, 'ISO ')),
lr_targets AS (
    SELECT * FROM lr_dict
    WHERE var_label = 'LEFT-RIGHT PLACEMENT' AND archive_id IN (SELECT archive_id FROM lr_iso_waves)
),
lr_waves AS (SELECT DISTINCT archive_id FROM lr_targets),
lr_country_vars AS (
    SELECT * FROM lr_dict
    WHERE contains(var_label, 'ISO ') AND archive_id IN (SELECT archive_id FROM lr_waves)
),
lr_weight_vars AS (
    SELECT archive_id, arg_min(var_name, var_pos) AS var_name FROM lr_dict
    WHERE archive_id IN (SELECT archive_id FROM lr_waves)
      AND var_label IN ('WEIGHT RESULT FROM TARGET', 'EUROPEAN WEIGHT', 'NATION WEIGHT', 'WEIGHT EUROPE')
    GROUP BY archive_id
),
lr_id_vars AS (
    SELECT archive_id, arg_min(var_name, var_pos) AS var_name FROM lr_dict
    WHERE archive_id IN (SELECT archive_id FROM lr_waves)
      AND regexp_matches(lower(var_label), 'id serial number|respondent id|unique case id|unique id|serial case id')
      AND (regexp_matches(lower(var_name), '^(v|uniqid|unique_id)') OR var_name = 'caseid')
    GROUP BY archive_id
),
lr_roles AS (
    SELECT archive_id, var_name, 'country' AS role FROM lr_country_vars
    UNION ALL SELECT archive_id, var_name, 'weight' FROM lr_weight_vars
    UNION ALL SELECT archive_id, var_name, 'id' FROM lr_id_vars
    UNION ALL SELECT archive_id, var_name, 'lrscale' FROM lr_targets
),
lr_resp AS (
    SELECT c.archive_id, c.row_pos,
        max(CASE WHEN r.role = 'country' THEN c.value_code END) AS country,
        max(CASE WHEN r.role = 'lrscale' THEN c.value_code END) AS lr_code,
        max(CASE WHEN r.role = 'weight' AND NOT isnan(c.num_code) THEN c.num_code END) AS weight_src,
        max(CASE WHEN r.role = 'id' THEN c.value_code END) AS id
    FROM coded_cells c LEFT JOIN lr_roles r USING (archive_id, var_name)
    WHERE c.archive_id IN (SELECT archive_id FROM lr_waves)
    GROUP BY c.archive_id, c.row_pos
),
lr_numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY archive_id ORDER BY row_pos) AS BIGINT) AS caseid FROM lr_resp
),
lr_kept AS (
    SELECT archive_id, caseid, id,
        CASE WHEN weight_src IS NULL OR weight_src = 0 THEN 1.0 ELSE weight_src END AS weight,
        country,
        CASE WHEN regexp_full_match(lr_code, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              AND CAST(trim(lr_code) AS DOUBLE) <= 10 THEN CAST(trim(lr_code) AS DOUBLE) END AS lrscale
    FROM lr_numbered WHERE country IS NOT NULL OR lr_code IS NOT NULL
),
harmonized AS (
    SELECT k.archive_id, k.caseid, k.id, k.weight, k.country, k.lrscale, f.year, f.wave, f.mid_survey,
        f.timeframe,
        CASE WHEN avg(k.weight) OVER (PARTITION BY k.archive_id, k.country) = 0 THEN NULL
             ELSE k.weight / avg(k.weight) OVER (PARTITION BY k.archive_id, k.country) END AS weight_cal
    FROM lr_kept k LEFT JOIN fieldwork f USING (archive_id)
),
