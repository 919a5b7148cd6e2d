WITH
words AS (
    SELECT archive_id, var_name, unnest(regexp_extract_all(lower(var_label), '\p{L}+')) AS word
    FROM (SELECT DISTINCT archive_id, var_name, var_label FROM var_dictionary WHERE var_label IS NOT NULL)
)
SELECT word, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT (archive_id, var_name)) AS BIGINT) AS n_labels
FROM words
WHERE word NOT IN ('a', 'an', 'and', 'for', 'from', 'in', 'of', 'on', 'or', 'the', 'to', 'with')
GROUP BY word
