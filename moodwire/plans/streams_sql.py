"""DuckDB reference queries for the ``streams`` jobs that do not depend on model weights."""

from moodwire.plans.inputs_sql import (
    ARTICLES,
    EXAMPLES,
    IS_POSITIVE,
    MESSAGES,
    NEWEST_FIRST,
    SENTIMENT,
    SENTIMENT_COUNTS,
    OCCURRENCE_ORDER,
    with_title_key,
    tokens,
)

DEDUPLICATED_PREDICTIONS = "(SELECT DISTINCT ON (seq) * FROM stored_predictions)"

STREAM_POLL_INGEST = f"""
WITH {ARTICLES}
SELECT title_key, title, description, source, url, published_at, fetched_at AS ingested_at,
    response_id, article_pos
FROM {with_title_key('articles')}
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY response_id, article_pos) = 1"""

TOPIC_FROM_LATEST_OFFSETS = f"""
WITH {MESSAGES},
started AS (
    SELECT *, max(msg_offset) FILTER (broker_ts < TIMESTAMPTZ '2024-03-18 00:00:00Z')
        OVER (PARTITION BY msg_partition) AS start_offset
    FROM messages)
SELECT msg_partition, msg_offset, broker_ts, title, corrupt
FROM started WHERE start_offset IS NULL OR msg_offset > start_offset"""

STREAM_TITLES_WITH_EXPIRY = f"""
WITH RECURSIVE sightings AS (
    SELECT seq, title_key, title, source, ingested_at FROM {with_title_key('queued_headlines')}
    WHERE ingested_at IS NOT NULL),
admitted AS (
    (SELECT DISTINCT ON (title_key) * FROM sightings ORDER BY ingested_at, seq)
    UNION ALL
    (SELECT DISTINCT ON (later.title_key) later.* FROM admitted JOIN sightings later
        ON later.title_key = admitted.title_key
        AND epoch_us(later.ingested_at) - epoch_us(admitted.ingested_at) >= 86400000000
    ORDER BY later.ingested_at, later.seq))
SELECT * FROM admitted"""

STREAM_TITLE_REGISTRY = f"""
SELECT title_key, count(*) AS sightings, min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen, first(seq ORDER BY {OCCURRENCE_ORDER}) AS first_seq,
    first(source ORDER BY {OCCURRENCE_ORDER}) AS first_source
FROM {with_title_key('queued_headlines')} GROUP BY title_key"""

STREAM_RECENT_PREDICTIONS = f"""
SELECT *, count(*) OVER (PARTITION BY sentiment) AS sentiment_cnt
FROM (
    SELECT row_number() OVER (ORDER BY {NEWEST_FIRST})::INT AS recency, seq,
        {SENTIMENT} AS sentiment, title, source, url, ingested_at
    FROM {DEDUPLICATED_PREDICTIONS} QUALIFY recency <= 200)"""

STREAM_SLIDING_SENTIMENT = f"""
SELECT to_timestamp((floor(epoch(ingested_at) / 900) - quarters_back) * 900) AS window_start,
    coalesce(source, '') AS source, {SENTIMENT_COUNTS}
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM {DEDUPLICATED_PREDICTIONS})
WHERE ingested_at IS NOT NULL GROUP BY 1, 2"""

STREAM_NEGATIVE_ALERTS = f"""
SELECT feed_id, title_key, seq, source, url, ingested_at
FROM (SELECT *, {tokens('title')} AS held FROM {with_title_key('stored_predictions')})
JOIN (SELECT feed_id, {tokens('search_terms')} AS needed FROM poll_feeds)
    ON len(needed) > 0 AND list_has_all(held, needed)
WHERE NOT ({IS_POSITIVE})
QUALIFY row_number() OVER (PARTITION BY feed_id, title_key ORDER BY seq) = 1"""

STREAM_LABEL_FEEDBACK = f"""
WITH {EXAMPLES}
SELECT example_id, seq, label_str, {SENTIMENT} AS sentiment, label_str = sentiment AS correct
FROM examples JOIN stored_predictions ON title = text
    AND epoch_us(labelled_at) - epoch_us(ingested_at) BETWEEN 0 AND 72 * 3600000000
QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY {NEWEST_FIRST}) = 1"""
