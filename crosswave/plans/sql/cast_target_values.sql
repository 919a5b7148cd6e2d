SELECT target_value,
    CASE WHEN regexp_full_match(target_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(trim(target_value) AS DOUBLE) END AS value
FROM (SELECT DISTINCT target_value FROM crosswalk_edits WHERE target_value IS NOT NULL)
