WITH asked AS (SELECT DISTINCT var_label, archive_id, var_name FROM var_dictionary WHERE var_label IS NOT NULL),
coding AS (SELECT DISTINCT var_label, archive_id, value_code, value_label FROM asked JOIN value_labels USING (archive_id, var_name)),
steps AS (
    SELECT a.var_label, a.archive_id, max(b.archive_id) AS previous_wave
    FROM asked a JOIN asked b ON a.var_label = b.var_label AND b.archive_id < a.archive_id GROUP BY ALL
),
now AS (SELECT s.*, value_code, value_label FROM steps s JOIN coding USING (var_label, archive_id)),
before AS (
    SELECT s.*, value_code, value_label
    FROM steps s JOIN coding c ON c.var_label = s.var_label AND c.archive_id = s.previous_wave
)
SELECT var_label, archive_id, previous_wave, 'added' AS change, value_code, value_label FROM (FROM now EXCEPT FROM before)
UNION ALL
SELECT var_label, archive_id, previous_wave, 'removed', value_code, value_label FROM (FROM before EXCEPT FROM now)
