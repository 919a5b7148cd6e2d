-- Trust items with their target names, straight from the label rules.
tr_dict AS (SELECT DISTINCT archive_id, var_pos, var_name, var_label FROM var_dictionary),
tr_floor AS (
    SELECT min(archive_id) AS floor FROM fw_years
    WHERE len(years) > 0 AND CAST(years[1] AS INTEGER) >= 1995
),
tr_items AS (
    SELECT d.*,
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(slug,
            'nat_parliament|^parliament$', 'national_parliament', 'g'),
            'nat_government|^government$', 'national_government', 'g'),
            'regloc', 'regional_local', 'g'),
            'written_press', 'press', 'g'),
            '^justice$', 'justice_legal_system', 'g'),
            'religious_inst', 'religious_institutions', 'g'),
            'charitable_org', 'charities', 'g'),
            'polit_parties', 'political_parties', 'g'),
            'internet_websites', 'internet', 'g') AS target_var
    FROM (
        SELECT d.*,
            regexp_replace(regexp_replace(replace(regexp_replace(trim(regexp_replace(
                regexp_replace(lower(var_label), '[:/&-]|^\s+', '', 'g'),
                'trust in institutions|trust institutions|eu attitudes|trust in|rely on|trust', '', 'g')),
                '  ', ' ', 'g'), ' ', '_'), '^[a-z]{1,2}[0-9]{1,2}_[0-9]_', ''),
                'the_|_\(10pscale\)', '', 'g') AS slug
        FROM tr_dict d
        WHERE regexp_matches(var_label, 'TRUST|RELY')
          AND archive_id >= (SELECT floor FROM tr_floor)
          AND NOT regexp_matches(var_label, 'TRUST IN PEOPLE|INDEX|TRUST THAT|(REC)')
          AND NOT regexp_matches(var_label, 'RELY ON OTHER|TRUSTWORTHY')
    ) d
),
