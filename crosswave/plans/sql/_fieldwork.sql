-- Fieldwork dates per wave: start year, months, mid-fieldwork date.
fw_parts AS (
    SELECT archive_id, wave, timeframe,
        list_filter(regexp_extract_all(timeframe, '[0-9]+'), lambda x: length(x) = 4) AS years,
        string_split(regexp_replace(timeframe, '[0-9\s]', '', 'g'), '-') AS pieces
    FROM wave_metadata
),
fw_months AS (
    SELECT *,
        nullif(coalesce(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
            'August', 'September', 'October', 'November', 'December'], pieces[1]), 0), 0) AS m1,
        CASE WHEN len(pieces) >= 2 THEN nullif(coalesce(list_position(['January', 'February', 'March',
            'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'],
            pieces[2]), 0), 0) END AS m2
    FROM fw_parts
),
fw_years AS (
    SELECT *,
        CASE WHEN len(years) = 0 OR years IS NULL THEN NULL
             WHEN len(years) = 1 AND m2 IS NOT NULL AND m2 < m1 THEN CAST(years[1] AS INTEGER) - 1
             ELSE CAST(years[1] AS INTEGER) END AS year,
        CASE WHEN len(years) = 0 OR years IS NULL THEN NULL ELSE CAST(years[len(years)] AS INTEGER) END AS end_year
    FROM fw_months
),
fieldwork AS (
    SELECT archive_id, wave, timeframe, year,
        lpad(CAST(m1 AS VARCHAR), 2, '0') AS month1,
        lpad(CAST(m2 AS VARCHAR), 2, '0') AS month2,
        CAST(make_date(year, m1, 1) + CAST(floor(date_diff('day', make_date(year, m1, 1),
            make_date(end_year, coalesce(m2, m1), 28)) / 2) AS INTEGER) AS DATE) AS mid_survey
    FROM fw_years
),
