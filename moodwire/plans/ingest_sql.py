"""DuckDB reference queries for the jobs in ``ingest``."""

from moodwire.plans.inputs_sql import (
    ARTICLES,
    MESSAGES,
    POLLS,
    OCCURRENCE_ORDER,
    with_title_key,
    parse_time,
    strip_whitespace,
    tokens,
    utc_day,
)

FULL_TEXT_TOKENS = f"list_concat({tokens('title')}, {tokens('description')})"

RESPONSE_ARTICLES = f"""
WITH {ARTICLES}
SELECT response_id, article_pos, title, description, source, url, published_at, lang, fetched_at
FROM articles"""

INGEST_POLLED_HEADLINES = f"""
WITH {ARTICLES}
SELECT title_key, title, description, source, url, published_at, fetched_at AS ingested_at, lang,
    response_id, article_pos
FROM {with_title_key('articles')}
QUALIFY row_number() OVER (
    PARTITION BY title_key ORDER BY fetched_at, response_id, article_pos) = 1"""

DECODE_TOPIC_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, title, description, source, url, published_at, ingested_at,
    corrupt
FROM messages"""

FIRST_SEEN_HEADLINES = f"""
SELECT title_key, seq, title, description, source, url, ingested_at, lang,
    count(*) OVER (PARTITION BY title_key) AS sightings
FROM {with_title_key('queued_headlines')}
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY {OCCURRENCE_ORDER}) = 1"""

KEYWORD_LANGUAGE_SEARCH = f"""
SELECT seq, title, source, url, ingested_at,
    list_contains({tokens('title')}, 'technology') AS in_title
FROM queued_headlines
WHERE lang = 'en' AND list_contains({FULL_TEXT_TOKENS}, 'technology')"""

NEWEST_SEARCH_PAGE = f"""
SELECT seq, title, description, source, url, {parse_time('published_raw')} AS published_at
FROM queued_headlines
WHERE lang = 'en' AND list_contains({FULL_TEXT_TOKENS}, 'technology')
ORDER BY published_at DESC NULLS LAST, seq DESC LIMIT 50"""

FEED_NEWEST_PAGES = f"""
WITH headlines AS (
    SELECT *, {parse_time('published_raw')} AS published_at, {FULL_TEXT_TOKENS} AS held
    FROM queued_headlines),
searches AS (SELECT feed_id, lang AS feed_lang, {tokens('search_terms')} AS needed FROM poll_feeds)
SELECT feed_id,
    row_number() OVER (PARTITION BY feed_id ORDER BY published_at DESC NULLS LAST, seq DESC)::INT
        AS page_pos,
    seq, title, source, published_at
FROM headlines JOIN searches
    ON (feed_lang IS NULL OR feed_lang = lang) AND list_has_all(held, needed)
QUALIFY page_pos <= 50"""

CHANNEL_RECONCILIATION = f"""
WITH {ARTICLES}, {MESSAGES},
sightings AS (
    SELECT title, 'poll' AS channel FROM articles
    UNION ALL SELECT title, 'topic' FROM messages
    UNION ALL SELECT title, 'queue' FROM queued_headlines)
SELECT title_key,
    count(*) FILTER (channel = 'poll') AS poll_rows,
    count(*) FILTER (channel = 'topic') AS topic_rows,
    count(*) FILTER (channel = 'queue') AS queue_rows,
    count(DISTINCT channel) = 3 AS in_all
FROM {with_title_key('sightings')} GROUP BY title_key"""

POLL_YIELD = f"""
WITH {ARTICLES},
ranked AS (
    SELECT response_id, {strip_whitespace('title')} AS title_key,
        row_number() OVER (PARTITION BY title_key ORDER BY fetched_at, response_id, article_pos)
            AS sighting
    FROM articles)
SELECT feed_id, {utc_day('fetched_at')} AS utc_day,
    count(DISTINCT response_id) AS polls,
    count(DISTINCT response_id) FILTER (has_failed) AS failed,
    count(title_key) AS articles,
    count(*) FILTER (title_key = '') AS blank,
    count(*) FILTER (title_key <> '' AND sighting = 1) AS fresh,
    count(*) FILTER (title_key <> '' AND sighting > 1) AS repeated
FROM polls LEFT JOIN ranked USING (response_id) GROUP BY ALL"""

FEED_OUTAGES = f"""
WITH {POLLS},
numbered AS (
    SELECT *, count(*) FILTER (NOT has_failed) OVER feed AS run, row_number() OVER feed AS place,
        lead(fetched_at) OVER feed AS next_at
    FROM polls WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, response_id))
SELECT first(response_id ORDER BY place) AS first_response_id, feed_id,
    min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS polls,
    count(*) FILTER (http_status = 429) AS rate_limited,
    last(next_at ORDER BY place) AS recovered_at
FROM numbered WHERE has_failed GROUP BY feed_id, run"""

PAGE_OVERLAP = f"""
WITH {ARTICLES},
titled AS (
    SELECT response_id, feed_id, fetched_at, list(DISTINCT title_key) AS held
    FROM {with_title_key('articles')} GROUP BY ALL),
paired AS (
    SELECT *, lag(response_id) OVER feed AS previous_response_id, lag(held) OVER feed AS held_before
    FROM titled WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, response_id))
SELECT response_id, feed_id, previous_response_id, len(held) AS titles,
    len(list_intersect(held, held_before)) AS shared_titles, shared_titles = 0 AS possible_gap
FROM paired WHERE previous_response_id IS NOT NULL"""

TOPIC_PARTITION_HEALTH = f"""
WITH {MESSAGES},
timed AS (
    SELECT *, epoch_us(max(broker_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
        - epoch_us(broker_ts) AS lateness
    FROM decoded)
SELECT topic, msg_partition, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    max(msg_offset) AS last_offset, count(*) FILTER (corrupt) AS corrupt_messages,
    count(*) FILTER (lateness > 0) AS out_of_order, max(lateness) AS max_lateness_us
FROM timed GROUP BY topic, msg_partition"""

SOURCE_FIRST_REPORTS = f"""
WITH reports AS (
    SELECT title_key, source, min(epoch_us(ingested_at)) AS micros
    FROM {with_title_key('queued_headlines')} WHERE ingested_at IS NOT NULL AND source <> '' GROUP BY ALL),
lags AS (
    SELECT source, count(*) OVER title > 1 AS shared, (micros - min(micros) OVER title) / 1e6 AS lag
    FROM reports WINDOW title AS (PARTITION BY title_key))
SELECT source, count(*) AS titles, count(*) FILTER (shared) AS shared_titles,
    count(*) FILTER (shared AND lag = 0) AS first_reports,
    avg(lag) FILTER (shared) AS mean_lag_seconds
FROM lags GROUP BY source"""

HEADLINE_REVISIONS = f"""
WITH marked AS (
    SELECT *, title_key IS DISTINCT FROM
        lag(title_key) OVER (PARTITION BY url ORDER BY ingested_at, seq) AS changed
    FROM {with_title_key('queued_headlines')} WHERE ingested_at IS NOT NULL AND url <> ''),
numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY ingested_at, seq))::INT
        AS version_no
    FROM marked)
SELECT url, version_no, title_key, min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY url, version_no, title_key
QUALIFY count(*) OVER (PARTITION BY url) > 1"""

STORY_GROUPS = f"""
WITH RECURSIVE sightings AS {with_title_key('queued_headlines')},
titles AS (SELECT title_key, min(seq) AS seq, count(*) AS seen FROM sightings GROUP BY title_key),
urls AS (SELECT DISTINCT title_key, url FROM sightings WHERE url <> ''),
reached(title_key, seq) AS (
    SELECT title_key, seq FROM titles
    UNION
    SELECT there.title_key, reached.seq
    FROM reached JOIN urls here USING (title_key) JOIN urls there USING (url)),
stories AS (SELECT title_key, min(seq) AS story_id FROM reached GROUP BY title_key)
SELECT title_key, story_id, count(*) OVER story AS story_titles,
    (sum(seen) OVER story)::BIGINT AS story_sightings
FROM stories JOIN titles USING (title_key) WINDOW story AS (PARTITION BY story_id)"""

POLLING_TRADEOFFS = f"""
WITH {ARTICLES},
settings AS (
    SELECT * FROM unnest([5, 20, 50]) a(page_size), unnest([10, 600, 3600]) b(interval_seconds)),
kept AS (
    SELECT feed_id, page_size, interval_seconds, response_id FROM feed_responses, settings
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, page_size, interval_seconds,
            floor(epoch_us(fetched_at) / (interval_seconds * 1000000::BIGINT))
        ORDER BY fetched_at, response_id) = 1),
counts AS (SELECT feed_id, page_size, interval_seconds, count(*) AS polls FROM kept GROUP BY ALL),
firsts AS (
    SELECT feed_id, title_key, min(fetched_at) AS first_at FROM {with_title_key('articles')} GROUP BY ALL),
seen AS (
    SELECT feed_id, page_size, interval_seconds, title_key, min(fetched_at) AS seen_at
    FROM {with_title_key('articles')} JOIN kept USING (feed_id, response_id)
    WHERE article_pos < page_size GROUP BY ALL)
SELECT feed_id, page_size, interval_seconds, polls, count(seen_at) AS titles,
    count(first_at) - count(seen_at) AS lost,
    avg((epoch_us(seen_at) - epoch_us(first_at)) / 1e6) AS mean_delay_seconds
FROM counts LEFT JOIN firsts USING (feed_id)
    LEFT JOIN seen USING (feed_id, page_size, interval_seconds, title_key)
GROUP BY ALL"""

SOURCE_ALIASES = """
WITH named AS (
    SELECT source, url,
        nullif(lower(regexp_extract(url, '^[Hh][Tt][Tt][Pp][Ss]?://([^/?#:]*)', 1)), '') AS host
    FROM queued_headlines WHERE source <> ''),
sites AS (SELECT host FROM named GROUP BY host HAVING count(DISTINCT url) > 1),
homes AS (
    SELECT source, host AS home_host FROM named JOIN sites USING (host) GROUP BY source, host
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(DISTINCT url) DESC, host) = 1),
sources AS (
    SELECT source, count(*) AS sightings, home_host FROM named LEFT JOIN homes USING (source)
    GROUP BY ALL)
SELECT *, first_value(source) OVER (one_outlet ORDER BY sightings DESC, source) AS outlet,
    (sum(sightings) OVER one_outlet)::BIGINT AS outlet_sightings
FROM sources
WINDOW one_outlet AS (PARTITION BY home_host, CASE WHEN home_host IS NULL THEN source END)"""
