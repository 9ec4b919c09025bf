"""DuckDB expressions and CTEs shared by the ``*_sql`` modules."""

WHITE_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DATE_AND_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

IS_POSITIVE = "prediction IS NOT DISTINCT FROM 1"
SENTIMENT = f"CASE WHEN {IS_POSITIVE} THEN 'Positive' ELSE 'Negative' END"
SENTIMENT_COUNTS = (
    f"count(*) FILTER ({IS_POSITIVE}) AS positives, "
    f"count(*) FILTER (NOT ({IS_POSITIVE})) AS negatives"
)
NEWEST_FIRST = "ingested_at DESC NULLS LAST, seq DESC"
OCCURRENCE_ORDER = "ingested_at NULLS LAST, seq"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def with_title_key(table: str) -> str:
    return f"(SELECT *, {strip_whitespace('title')} AS title_key FROM {table} WHERE title_key <> '')"


def tokens(text: str, pattern: str = "[a-z0-9_]+") -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '{pattern}')"


def explode_terms(table: str, text: str) -> str:
    """Explode ``text`` into one row per ``term`` occurrence, excluding English stop words."""
    return f"""(
        SELECT * FROM (SELECT *, unnest({tokens(text)}) AS term FROM {table})
        WHERE term NOT IN (SELECT word FROM stop_words WHERE lang = 'en'))"""


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def parse_time(text: str) -> str:
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{DATE_AND_TIME}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{DATE_AND_TIME}') THEN {text} || 'Z'
        END AS TIMESTAMPTZ)"""


def json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def with_bucket(table: str) -> str:
    """Add the hash ``bucket`` of the ASCII ``term``: 18 bits of MurmurHash3 x86-32 with seed 42."""

    def multiply_uint32(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"

    def rotate_left(value: str, bits: int) -> str:
        return f"({multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"

    def read_block(offset: str) -> str:
        shifted_bytes = (
            f"ascii(substr(term, {offset} + {i + 1}, 1))::BIGINT * {256**i}"
            for i in range(4)
        )
        return f"({' + '.join(shifted_bytes)})::UBIGINT"

    def mix_block(value: str) -> str:
        return multiply_uint32(
            rotate_left(multiply_uint32(value, 0xCC9E2D51), 15), 0x1B873593
        )

    hash_update = f"({multiply_uint32(rotate_left('xor(h, k)', 13), 5)} + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT"
    return f"""(
        SELECT * EXCLUDE (blocks, h1, h2, h3, h4), (xor(h4, h4 >> 16) % 262144)::INT AS bucket
        FROM (
            SELECT *,
                list_transform(range(length(term) // 4), lambda i: {mix_block(read_block('4 * i'))})
                    AS blocks,
                list_reduce(list_prepend(42::UBIGINT, blocks), lambda h, k: {hash_update}) AS h1,
                xor(xor(h1, {mix_block(read_block('length(term) // 4 * 4'))}), length(term)::UBIGINT)
                    AS h2,
                {multiply_uint32('xor(h2, h2 >> 16)', 0x85EBCA6B)} AS h3,
                {multiply_uint32('xor(h3, h3 >> 13)', 0xC2B2AE35)} AS h4
            FROM {table}))"""


EXAMPLES = """examples AS (
    SELECT *, (label_str = 'Positive')::INT AS label FROM labelled_headlines
    WHERE text IS NOT NULL AND label_str IN ('Positive', 'Negative'))"""

POLLS = f"""polls AS (
    SELECT *, CASE WHEN http_status < 400 THEN {json_object('body')} END AS content,
        content IS NULL AS has_failed
    FROM feed_responses)"""

ARTICLES = f"""{POLLS},
pages AS (
    SELECT * EXCLUDE (body, content), provider IS NOT DISTINCT FROM 'newsdata' AS has_results,
        CASE WHEN has_results THEN json_extract(content, '$.results[*]')[:50]
            ELSE json_extract(content, '$.articles[*]') END AS items
    FROM polls),
elements AS (
    SELECT * EXCLUDE (items), unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INT AS article_pos
    FROM pages),
members AS (
    SELECT response_id, feed_id, lang, fetched_at, article_pos,
        coalesce(item ->> '$.title', '') AS title,
        coalesce(item ->> '$.description', '') AS description,
        coalesce(item ->> if(has_results, '$.source_id', '$.source.name'), '') AS source,
        coalesce(item ->> if(has_results, '$.link', '$.url'), '') AS url,
        coalesce(item ->> if(has_results, '$.pubDate', '$.publishedAt'), '') AS time_text
    FROM elements),
articles AS (
    SELECT *, if(time_text = '', fetched_at, {parse_time('time_text')}) AS published_at
    FROM members)"""

MESSAGES = f"""offsets AS (
    SELECT topic, msg_partition, msg_offset, broker_ts, msg_value, count(*) AS deliveries
    FROM topic_messages GROUP BY ALL),
texts AS (SELECT *, try(decode(msg_value)) AS text FROM offsets),
contents AS (SELECT *, {json_object('text')} AS content FROM texts),
decoded AS (
    SELECT *, content ->> '$.title' AS title, content ->> '$.description' AS description,
        content ->> '$.source' AS source, content ->> '$.url' AS url,
        {parse_time("(content ->> '$.publishedAt')")} AS published_at,
        {parse_time("(content ->> '$.ingestedAt')")} AS ingested_at,
        content IS NULL AND msg_value IS NOT NULL
            AND {strip_whitespace('text')} IS DISTINCT FROM '' AS corrupt
    FROM contents),
messages AS (SELECT * FROM decoded WHERE topic = 'news-headlines')"""
