"""DuckDB SQL equivalents of the jobs in ``reports`` that compute exact results."""

from moodwire.plans.inputs_sql import (
    IS_POSITIVE,
    NEWEST_FIRST,
    SENTIMENT,
    SENTIMENT_COUNTS,
    tokens,
    utc_day,
)

LATEST_PREDICTIONS = f"""
SELECT seq, {SENTIMENT} AS sentiment, title, source, url, published_at, ingested_at
FROM stored_predictions ORDER BY {NEWEST_FIRST} LIMIT 50"""

RECENT_SENTIMENT_COUNTS = f"""
SELECT {SENTIMENT} AS sentiment, count(*) AS cnt
FROM (SELECT * FROM stored_predictions ORDER BY {NEWEST_FIRST} LIMIT 200) GROUP BY 1"""

MERGE_SENTIMENT_COUNTS = f"""
WITH daily AS (
    SELECT {utc_day('ingested_at')}, coalesce(source, '') AS source, {SENTIMENT} AS sentiment,
        count(*) AS cnt
    FROM stored_predictions GROUP BY 1, 2, 3)
SELECT 'source' AS scope, source, sentiment, sum(cnt)::BIGINT AS cnt, count(*) AS partials
FROM daily GROUP BY source, sentiment
UNION ALL
SELECT 'all', '', sentiment, sum(cnt)::BIGINT, count(*) FROM daily GROUP BY sentiment"""

SOURCE_RECENT_SENTIMENT = f"""
WITH recent AS (
    SELECT coalesce(source, '') AS outlet, title, ingested_at, prediction,
        row_number() OVER (PARTITION BY outlet ORDER BY {NEWEST_FIRST}) AS place
    FROM stored_predictions QUALIFY place <= 200)
SELECT outlet AS source, {SENTIMENT_COUNTS}, first(title ORDER BY place) AS latest_title,
    first(ingested_at ORDER BY place) AS latest_ingested_at
FROM recent GROUP BY outlet"""

RECENT_COUNTS_HISTORY = f"""
SELECT seq, ingested_at, count(*) FILTER ({IS_POSITIVE}) OVER chart AS positives,
    count(*) FILTER (NOT ({IS_POSITIVE})) OVER chart AS negatives
FROM (SELECT DISTINCT seq, ingested_at, prediction FROM stored_predictions)
WHERE ingested_at IS NOT NULL
WINDOW chart AS (ORDER BY ingested_at, seq ROWS 199 PRECEDING)"""

HOURLY_SENTIMENT_TREND = f"""
WITH hours AS (
    SELECT floor(epoch(ingested_at) / 3600)::BIGINT AS hour_no, {SENTIMENT_COUNTS}
    FROM stored_predictions WHERE ingested_at IS NOT NULL GROUP BY 1)
SELECT to_timestamp(hour_no * 3600) AS hour_start, positives, negatives,
    positives / (positives + negatives) AS positive_share,
    sum(positives) OVER recent / sum(positives + negatives) OVER recent AS share_24h
FROM hours WINDOW recent AS (ORDER BY hour_no RANGE 23 PRECEDING)"""

FEED_SENTIMENT_DAILY = f"""
SELECT feed_id, {utc_day('ingested_at')} AS utc_day, {SENTIMENT_COUNTS},
    positives / count(*) AS positive_share
FROM (SELECT *, {tokens('title')} AS held FROM stored_predictions WHERE ingested_at IS NOT NULL)
JOIN (SELECT feed_id, {tokens('search_terms')} AS needed FROM poll_feeds)
    ON len(needed) > 0 AND list_has_all(held, needed)
GROUP BY 1, 2"""

SOURCE_SENTIMENT_SHIFTS = f"""
WITH days AS (
    SELECT coalesce(source, '') AS source, {utc_day('ingested_at')} AS utc_day,
        count(*) AS headlines, {SENTIMENT_COUNTS}
    FROM stored_predictions WHERE ingested_at IS NOT NULL GROUP BY 1, 2),
shares AS (
    SELECT source, utc_day, headlines, positives / headlines AS positive_share,
        sum(positives) OVER week / sum(headlines) OVER week AS baseline_share
    FROM days
    WINDOW week AS (PARTITION BY source ORDER BY utc_day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN baseline_share NOT IN (0, 1) THEN (positive_share - baseline_share)
    / sqrt(baseline_share * (1 - baseline_share) / headlines) END AS z_score
FROM shares"""
