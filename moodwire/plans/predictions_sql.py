"""DuckDB SQL equivalents of the jobs in ``predictions`` that do not depend on fitted weights."""

from moodwire.plans.inputs_sql import OCCURRENCE_ORDER, with_title_key, strip_whitespace

COMPACT_PREDICTIONS = f"""
SELECT title_key, seq, title, source, prediction, ingested_at,
    count(*) OVER same - count(DISTINCT seq) OVER same AS replays,
    count(DISTINCT seq) OVER same - 1 AS repeats
FROM {with_title_key('stored_predictions')}
WINDOW same AS (PARTITION BY title_key)
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY {OCCURRENCE_ORDER}) = 1"""

VALIDATE_PREDICTIONS = f"""
WITH flagged AS (
    SELECT seq, count(*) OVER (PARTITION BY seq) > 1 AS replayed,
        coalesce({strip_whitespace('title')}, '') = '' AS blank_title,
        ingested_at IS NULL AS no_time,
        coalesce(prediction NOT IN (0, 1), true) AS bad_class,
        NOT coalesce(len(prob) = 2 AND prob[1] BETWEEN 0 AND 1 AND prob[2] BETWEEN 0 AND 1
            AND abs(prob[1] + prob[2] - 1) <= 1e-6, false) AS bad_prob,
        NOT bad_class AND NOT bad_prob AND prediction <> (prob[2] > 0.5)::INT AS mismatch
    FROM stored_predictions)
SELECT DISTINCT * FROM flagged
WHERE replayed OR blank_title OR no_time OR bad_class OR bad_prob OR mismatch"""
