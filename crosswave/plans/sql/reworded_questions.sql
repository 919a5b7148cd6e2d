WITH
-- include: _dictionary
fresh AS (SELECT * FROM dictionary_updates WHERE archive_id NOT IN (SELECT archive_id FROM var_dictionary)),
win AS (SELECT archive_id, arg_max(batch_id, (published_at, batch_id)) AS batch_id FROM fresh GROUP BY archive_id),
grown AS (
    SELECT archive_id, var_label FROM d_dict
    UNION SELECT archive_id, var_label FROM fresh JOIN win USING (archive_id, batch_id)
),
labels AS (
    SELECT var_label, list(DISTINCT archive_id) AS waves, lower(regexp_replace(trim(var_label), '\s+', ' ', 'g')) AS text
    FROM grown WHERE var_label IS NOT NULL GROUP BY var_label
),
pairs AS (
    SELECT a.var_label AS label_a, b.var_label AS label_b, levenshtein(a.text, b.text) AS distance,
        greatest(length(a.text), length(b.text)) AS longer, len(a.waves) AS waves_a, len(b.waves) AS waves_b
    FROM labels a JOIN labels b ON a.var_label < b.var_label AND NOT list_has_any(a.waves, b.waves)
)
SELECT label_a, label_b, distance, waves_a, waves_b FROM pairs WHERE distance * 5 <= longer
