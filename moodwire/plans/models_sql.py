"""DuckDB SQL equivalents of the jobs in ``models`` that do not depend on fitted weights."""

ENCODE_LABELS = """
WITH ranked AS (
    SELECT label_str AS name,
        row_number() OVER (ORDER BY label_str IS NULL, count(*) DESC, label_str) - 1 AS place
    FROM labelled_headlines GROUP BY label_str)
SELECT example_id,
    CASE label_str WHEN 'Positive' THEN 1 WHEN 'Negative' THEN 0 END AS label,
    place::INT AS frequency_index,
    CASE WHEN label IS NULL THEN 'bad_label' WHEN text IS NULL THEN 'no_text' END AS rejected
FROM labelled_headlines JOIN ranked ON label_str IS NOT DISTINCT FROM name"""
