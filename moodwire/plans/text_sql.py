"""DuckDB reference queries for the ``text`` jobs."""

from moodwire.plans.inputs_sql import (
    EXAMPLES,
    SENTIMENT_COUNTS,
    with_title_key,
    explode_terms,
    tokens,
    utc_day,
    with_bucket,
)

UNICODE_TITLE_TOKENS = tokens("title", r"[\p{L}\p{M}\p{Nd}_]+")

QUEUE_BUCKETS = f"""queue_terms AS {explode_terms('queued_headlines', 'title')},
queue_buckets AS (
    SELECT seq, bucket, count(*)::INT AS term_count
    FROM queue_terms JOIN {with_bucket('(SELECT DISTINCT term FROM queue_terms)')} USING (term)
    GROUP BY ALL)"""

CORPUS_BUCKETS = f"""{EXAMPLES},
corpus_terms AS {explode_terms('examples', 'text')},
vocabulary AS {with_bucket('(SELECT term, count(*) AS uses FROM corpus_terms GROUP BY term)')},
frequencies AS (
    SELECT bucket, count(DISTINCT example_id) AS doc_freq
    FROM corpus_terms JOIN vocabulary USING (term) GROUP BY bucket)"""

HEADLINE_TOKENS = f"""
WITH english AS (SELECT coalesce(list(word), []) AS stopped FROM stop_words WHERE lang = 'en'),
split AS (
    SELECT seq, {tokens('title')} AS words,
        list_filter(words, lambda word: NOT list_contains(stopped, word)) AS kept
    FROM queued_headlines, english)
SELECT seq, array_to_string(words, ' ') AS tokens, array_to_string(kept, ' ') AS terms,
    len(words)::INT AS n_tokens, len(kept)::INT AS n_terms
FROM split"""

LANGUAGE_AWARE_TERMS = f"""
WITH lists AS (SELECT lang AS stop_lang, list(word) AS stopped FROM stop_words GROUP BY lang),
split AS (
    SELECT seq, {UNICODE_TITLE_TOKENS} AS words,
        if(lower(lang) IN (SELECT stop_lang FROM lists), lower(lang), 'en') AS stop_lang
    FROM queued_headlines),
filtered AS (
    SELECT seq, stop_lang,
        list_filter(words, lambda word: NOT list_contains(coalesce(stopped, []), word)) AS kept
    FROM split LEFT JOIN lists USING (stop_lang))
SELECT seq, stop_lang, array_to_string(kept, ' ') AS terms, len(kept)::INT AS n_terms
FROM filtered"""

HASHED_TERM_COUNTS = (
    f"WITH {QUEUE_BUCKETS} SELECT seq, bucket, term_count FROM queue_buckets"
)

BUCKET_IDF = f"""
WITH {CORPUS_BUCKETS}
SELECT *, ln((n_docs + 1) / (doc_freq + 1)) AS idf
FROM (SELECT bucket, doc_freq, (SELECT count(*) FROM examples) AS n_docs FROM frequencies)"""

HEADLINE_TFIDF = f"""
WITH {QUEUE_BUCKETS}, {CORPUS_BUCKETS}
SELECT seq, bucket,
    term_count * ln((SELECT count(*) + 1 FROM examples) / (coalesce(doc_freq, 0) + 1)) AS tfidf
FROM queue_buckets LEFT JOIN frequencies USING (bucket)"""

BUCKET_COLLISIONS = f"""
WITH {CORPUS_BUCKETS}
SELECT bucket, count(*)::INT AS n_terms, string_agg(term, ' ' ORDER BY term) AS terms,
    sum(uses)::BIGINT AS occurrences, first(term ORDER BY uses DESC, term) AS main_term
FROM vocabulary GROUP BY bucket HAVING count(*) > 1"""

VOCABULARY_COVERAGE = f"""
WITH {EXAMPLES},
titles AS (
    SELECT seq, count(*) AS terms,
        count(*) FILTER (term IN (SELECT term FROM {explode_terms('examples', 'text')})) AS known
    FROM {explode_terms('queued_headlines', 'title')} GROUP BY seq)
SELECT {utc_day('ingested_at')} AS utc_day, coalesce(lang, '') AS lang, count(*) AS headlines,
    coalesce(sum(terms), 0)::BIGINT AS n_terms,
    coalesce(sum(terms - known), 0)::BIGINT AS unknown_terms,
    sum(terms - known) / sum(terms) AS unknown_share,
    count(*) FILTER (coalesce(known, 0) = 0) AS blind_headlines
FROM queued_headlines LEFT JOIN titles USING (seq) WHERE ingested_at IS NOT NULL GROUP BY 1, 2"""

TERM_SENTIMENT = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM stored_predictions),
mentions AS (
    SELECT DISTINCT row_no, term, source, prediction FROM {explode_terms('numbered', 'title')})
SELECT term, {SENTIMENT_COUNTS}, count(DISTINCT nullif(source, '')) AS sources,
    positives / count(*) AS positive_share
FROM mentions GROUP BY term"""

TRENDING_TERMS = f"""
WITH daily AS (
    SELECT {utc_day('ingested_at')} AS utc_day, term, count(DISTINCT title_key) AS titles
    FROM {explode_terms(with_title_key('queued_headlines'), 'title')}
    WHERE ingested_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(yesterday.titles, 0) AS titles_before,
        (today.titles + 1) / (titles_before + 1) AS growth
    FROM daily today LEFT JOIN daily yesterday
        ON yesterday.term = today.term AND yesterday.utc_day = today.utc_day - 1)
SELECT utc_day,
    row_number() OVER (PARTITION BY utc_day ORDER BY growth DESC, titles DESC, term)::INT
        AS trend_rank,
    term, titles, titles_before, growth
FROM compared QUALIFY trend_rank <= 20"""
