WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
g AS (
    SELECT archive_id, country, count(*) AS n, count(lrscale) AS n_valid,
        sum(CASE WHEN lrscale IS NOT NULL THEN lrscale * weight_cal END) AS sxw,
        stddev_samp(lrscale) AS sd,
        sum(CASE WHEN lrscale IS NOT NULL THEN weight_cal END) AS sw
    FROM harmonized GROUP BY archive_id, country
)
SELECT archive_id, country, CAST(n AS BIGINT) AS n, CAST(n_valid AS BIGINT) AS n_valid,
    CASE WHEN n_valid > 0 THEN sxw / n_valid END AS mean,
    CASE WHEN n_valid > 1 THEN sd / sqrt(n) END AS se,
    CASE WHEN n_valid > 1 THEN sxw / n_valid - 1.96 * sd / sqrt(n) END AS lower,
    CASE WHEN n_valid > 1 THEN sxw / n_valid + 1.96 * sd / sqrt(n) END AS upper,
    CASE WHEN n_valid > 0 AND sw <> 0 THEN sxw / sw END AS mean_normalized
FROM g
