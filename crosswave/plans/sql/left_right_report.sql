WITH
-- include: _coded_cells
-- include: _fieldwork
-- include: _left_right
cohort AS (SELECT DISTINCT country FROM harmonized WHERE year < 2004),
rows_ AS (
    SELECT h.* FROM harmonized h
    WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.country IS NOT DISTINCT FROM h.country)
      AND NOT coalesce(h.country IN ('', 'CY-TCC', 'RS-KM', 'DE-E', 'DE-W', 'GB-GBN', 'GB-NIR', 'GB', 'DE'), false)
),
g AS (
    SELECT archive_id, country, count(*) AS n, count(lrscale) AS n_valid,
        sum(CASE WHEN lrscale IS NOT NULL THEN lrscale * weight_cal END) AS sxw,
        stddev_samp(lrscale) AS sd,
        sum(CASE WHEN lrscale IS NOT NULL THEN weight_cal END) AS sw,
        sum(CASE WHEN lrscale IS NULL THEN weight_cal ELSE 0 END) AS miss, sum(weight_cal) AS tot
    FROM rows_ GROUP BY archive_id, country HAVING count(lrscale) > 0
)
SELECT g.archive_id, g.country, f.year, f.wave, f.mid_survey, c.country_name,
    CAST(n AS BIGINT) AS n, CAST(n_valid AS BIGINT) AS n_valid,
    sxw / n_valid AS mean,
    CASE WHEN n_valid > 1 THEN sd / sqrt(n) END AS se,
    CASE WHEN n_valid > 1 THEN sxw / n_valid - 1.96 * sd / sqrt(n) END AS lower,
    CASE WHEN n_valid > 1 THEN sxw / n_valid + 1.96 * sd / sqrt(n) END AS upper,
    CASE WHEN sw <> 0 THEN sxw / sw END AS mean_normalized,
    CASE WHEN tot <> 0 THEN miss / tot END AS missing_share
FROM g LEFT JOIN fieldwork f USING (archive_id) LEFT JOIN countries c ON c.country = g.country
