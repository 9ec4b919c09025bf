"""DuckDB SQL equivalents of the jobs in ``quality`` that compute exact results."""

from moodwire.plans.inputs_sql import EXAMPLES, IS_POSITIVE, utc_day

SCORE_BAND = "least(floor(score * 10), 9)::INT"

LABELLED_PREDICTIONS = f"""{EXAMPLES},
labelled AS (
    SELECT *, prob[2] AS score FROM stored_predictions
    JOIN (SELECT text AS title, arg_max(label, example_id) AS label FROM examples GROUP BY text)
    USING (title)),
judged AS (SELECT * FROM labelled WHERE score BETWEEN 0 AND 1)"""

PREDICTION_AUC = f"""
WITH {LABELLED_PREDICTIONS},
ranked AS (
    SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid
    FROM judged)
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mid) FILTER (label = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked"""

THRESHOLD_CURVE = f"""
WITH {LABELLED_PREDICTIONS},
scores AS (SELECT score, sum(label) AS good, sum(1 - label) AS bad FROM judged GROUP BY score)
SELECT row_number() OVER above AS point_no, score AS threshold,
    (sum(good) OVER above)::BIGINT AS true_pos, (sum(bad) OVER above)::BIGINT AS false_pos,
    true_pos / nullif(sum(good) OVER (), 0) AS tpr, false_pos / nullif(sum(bad) OVER (), 0) AS fpr,
    true_pos / (true_pos + false_pos) AS precision_pos
FROM scores WINDOW above AS (ORDER BY score DESC)"""

SCORE_CALIBRATION = f"""
WITH {LABELLED_PREDICTIONS}
SELECT {SCORE_BAND} AS band, count(*) AS headlines, avg(score) AS mean_score,
    avg(label) AS positive_share, avg((score - label) ** 2) AS brier
FROM judged GROUP BY band"""

SOURCE_CONFUSION = f"""
WITH {LABELLED_PREDICTIONS}
SELECT coalesce(source, '') AS source,
    count(*) FILTER (shown AND label = 1) AS true_pos,
    count(*) FILTER (shown AND label = 0) AS false_pos,
    count(*) FILTER (NOT shown AND label = 0) AS true_neg,
    count(*) FILTER (NOT shown AND label = 1) AS false_neg,
    (true_pos + true_neg) / count(*) AS accuracy
FROM (SELECT *, {IS_POSITIVE} AS shown FROM labelled) GROUP BY 1"""

SCORE_DRIFT = f"""
WITH scored AS (
    SELECT {utc_day('ingested_at')} AS utc_day, prob[2] AS score, {SCORE_BAND} AS band
    FROM stored_predictions WHERE ingested_at IS NOT NULL AND prob[2] BETWEEN 0 AND 1),
days AS (SELECT utc_day, count(*) AS headlines, avg(score) AS mean_score FROM scored GROUP BY 1),
cells AS (
    SELECT utc_day, band, headlines, count(score) AS hits
    FROM (SELECT *, unnest(range(10)) AS band FROM days) LEFT JOIN scored USING (utc_day, band)
    GROUP BY ALL),
baseline AS (
    SELECT band, (sum(hits) + 1) / (sum(headlines) + 10) AS usual FROM cells
    WHERE utc_day <= (SELECT min(utc_day) + 6 FROM days) GROUP BY band),
drifts AS (
    SELECT utc_day, sum((today - usual) * ln(today / usual)) AS drift
    FROM (SELECT *, (hits + 1) / (headlines + 10) AS today FROM cells) JOIN baseline USING (band)
    GROUP BY utc_day)
SELECT * FROM days JOIN drifts USING (utc_day)"""
