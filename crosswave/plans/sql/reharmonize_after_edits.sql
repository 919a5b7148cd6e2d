WITH
-- include: _coded_cells
saved AS (SELECT DISTINCT ON (archive_id, var_name, value_code) * FROM stored_crosswalk),
latest AS (
    SELECT archive_id, var_name, value_code, max_by({'edit_id': edit_id, 'v': target_var, 't': target_value}, (edited_at, edit_id)) AS e
    FROM crosswalk_edits WHERE value_code IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT archive_id, var_name, value_code, CASE WHEN s.archive_id IS NULL THEN 'added' ELSE 'changed' END AS change,
        nullif(trim(s.target_var), '') AS old_target_var, nullif(trim(s.target_value), 'NA') AS old_target_value,
        nullif(trim(e.v), '') AS target_var, nullif(trim(e.t), 'NA') AS target_value, e.edit_id AS edit_id
    FROM latest LEFT JOIN saved s USING (archive_id, var_name, value_code)
),
counts AS (
    SELECT archive_id, var_name, value_code, count(DISTINCT row_pos) AS n FROM coded_cells
    ANTI JOIN missing_codes USING (archive_id, var_name, value_code) GROUP BY ALL
)
SELECT c.*, coalesce(n, 0) AS n FROM compared c LEFT JOIN counts USING (archive_id, var_name, value_code)
WHERE change = 'added' OR old_target_var IS DISTINCT FROM target_var OR old_target_value IS DISTINCT FROM target_value
