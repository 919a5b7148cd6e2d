SELECT archive_id, row_pos, CAST(row_number() OVER (PARTITION BY archive_id ORDER BY row_pos) AS BIGINT) AS caseid
FROM (SELECT DISTINCT archive_id, row_pos FROM answer_cells)
