WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
-- include: _trust
done AS (SELECT 'left_right' AS job, archive_id FROM lr_waves UNION ALL SELECT 'trust', archive_id FROM tr_waves)
SELECT job, archive_id FROM done
