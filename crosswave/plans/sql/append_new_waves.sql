WITH
-- include: _dictionary
fresh AS (SELECT * FROM dictionary_updates WHERE archive_id NOT IN (SELECT archive_id FROM var_dictionary)),
win AS (SELECT archive_id, arg_max(batch_id, (published_at, batch_id)) AS batch_id FROM fresh GROUP BY archive_id)
SELECT archive_id, var_pos, var_name, var_label FROM d_dict
UNION ALL
SELECT DISTINCT f.archive_id, f.var_pos, f.var_name, f.var_label FROM fresh f JOIN win USING (archive_id, batch_id)
