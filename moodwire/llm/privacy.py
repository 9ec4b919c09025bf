"""PII redaction based on the disclosure risk of terms (Sánchez and Batet, 2016).

The protected entities are the identifiers in the corpus. Masking one is not enough if other words
in the text allow re-identification, such as a rare surname that appears with only one address.
Risk is therefore estimated from corpus statistics. An entity ``c`` has information content
``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c; t) = log(p(c, t) / (p(c) p(t)))``,
where probabilities are relative document frequencies. A term that discloses too much is generalised
to its prefix, or removed if the prefix still discloses too much.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    xxhash64,
)

from moodwire import storage
from moodwire.llm import identifiers
from moodwire.llm.columns import make_arrow_udf, to_valid_utf8
from moodwire.llm.identifiers import Span
from moodwire.operators.joins import broadcast_if_small, broadcast_or_salted_join

TERM = "term"
WORD_PATTERN = re.compile(r"\w+")
MASK_PREFIX_LENGTH = 3
REDACTION_PLACEHOLDER = "<REMOVED>"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
# A task flushes its partial counts once it has buffered this many terms.
MAX_BUFFERED_TERMS = 1_000_000


def redact_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_disclosure: float = 0.9,
    min_texts: int = 2,
) -> DataFrame:
    """Return the id, redacted ``text`` and replaced ``spans`` for each input row.

    Span offsets are code points in the original text. Spans are ordered by kind (email, ip, card,
    phone, term) and start. A term is redacted if it discloses more than the fraction
    ``max_disclosure`` of an entity anywhere in the same document. The two must co-occur in at least
    ``min_texts`` distinct texts; otherwise any word that occurs once would appear identifying.

    Documents without identifiers are returned unchanged and are not shuffled. Null text is treated
    as empty, and long texts are not truncated. Null ids and duplicate rows are preserved and each
    count as a document. Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(col(id_col).alias("id"), to_valid_utf8(text_col).alias("text"))
    has_pii = make_arrow_udf(
        lambda text: bool(identifiers.find_spans(text)), "boolean"
    )("text")
    pii_docs = storage.materialize(
        texts.filter(has_pii).withColumn("doc", monotonically_increasing_id())
    )
    num_docs = texts.count()
    cooccurrences = _find_cooccurrences(
        texts, pii_docs, num_docs, max_disclosure, min_texts
    )
    risks = _compute_disclosure_risk(cooccurrences, num_docs, min_texts)
    risky_pairs = risks.filter(col("disclosure") > max_disclosure).select("pair")
    banned_terms = broadcast_or_salted_join(
        cooccurrences, storage.materialize(risky_pairs), "pair"
    ).groupBy("doc")
    banned_terms = banned_terms.agg(collect_set("pair.term").alias("banned"))

    redact_udf = make_arrow_udf(
        _redact_text, f"struct<text: string, spans: {SPANS_TYPE}>"
    )
    redacted_docs = pii_docs.join(banned_terms, "doc", "left").withColumn(
        "new", redact_udf("text", "banned")
    )
    clean_docs = texts.filter(~has_pii).withColumn("spans", array().cast(SPANS_TYPE))
    return (
        redacted_docs.select("id", "new.*")
        .union(clean_docs)
        .toDF(id_col, "text", "spans")
    )


def _find_cooccurrences(
    texts: DataFrame,
    pii_docs: DataFrame,
    num_docs: int,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return each document's entity-term pairs, pruning any that cannot exceed ``max_disclosure``.

    A pair occurs in no more texts than its entity or its term. Both must therefore occur in at
    least ``min_texts`` texts, and ``with_term`` must be below
    ``with_entity * (num_docs / with_entity) ** (1 - max_disclosure)``.
    """
    inverse_doc_freq = lit(num_docs) / col("with_entity")
    limit = ceil(col("with_entity") * inverse_doc_freq ** (1 - max_disclosure))
    mentions = storage.materialize(
        _find_entity_mentions(pii_docs, num_docs, min_texts).withColumn("limit", limit)
    )
    doc_limits = broadcast_if_small(
        mentions.groupBy("doc").agg(F.max("limit").alias("limit"))
    )
    terms_udf = make_arrow_udf(lambda text: sorted(_terms(text)), "array<string>")
    doc_terms = storage.materialize(
        pii_docs.join(doc_limits, "doc").select(
            "doc", "limit", terms_udf("text").alias("terms")
        )
    ).select("doc", "limit", explode("terms").alias("term"))

    max_limit = mentions.agg(F.max("limit")).first()[0] or 0
    term_counts = texts.select("text").mapInArrow(
        _count_terms, "term string, docs bigint"
    )
    term_counts = term_counts.groupBy("term").agg(F.sum("docs").alias("with_term"))
    term_counts = storage.materialize(
        term_counts.filter(col("with_term").between(min_texts, max_limit))
    )

    is_rare = col("with_term") <= col("limit")
    rare_terms = storage.materialize(
        broadcast_or_salted_join(doc_terms, term_counts, "term")
        .filter(is_rare)
        .drop("limit")
    )
    pair = struct("entity", "term", "with_entity", "with_term")
    return (
        mentions.join(rare_terms, "doc")
        .filter(is_rare)
        .select("doc", "content", pair.alias("pair"))
    )


def _find_entity_mentions(
    pii_docs: DataFrame, num_docs: int, min_texts: int
) -> DataFrame:
    """Return each document's entities that occur in at least ``min_texts`` distinct texts.

    Entities present in every document carry no information and are dropped. Entities that occur in
    the same set of documents are disclosed by the same terms, so only one representative is kept.
    """
    entities_udf = make_arrow_udf(_extract_entities, "array<string>")
    mentions = pii_docs.select(
        "doc",
        xxhash64("text").alias("content"),
        explode(entities_udf("text")).alias("entity"),
    )
    mentions = storage.materialize(mentions.withColumn("entity", xxhash64("entity")))
    entities = (
        mentions.groupBy("entity")
        .agg(
            count("*").alias("with_entity"),
            count_distinct("content").alias("texts"),
            bit_xor(xxhash64("doc")).alias("docs_hash"),
        )
        .filter((col("texts") >= min_texts) & (col("with_entity") < num_docs))
        .groupBy("with_entity", "docs_hash")
        .agg(F.min("entity").alias("entity"))
    )
    return broadcast_or_salted_join(mentions, storage.materialize(entities), "entity")


def _compute_disclosure_risk(
    cooccurrences: DataFrame, num_docs: int, min_texts: int
) -> DataFrame:
    """Compute ``PMI / IC`` for each ``pair`` found in at least ``min_texts`` distinct texts."""
    counts_by_text = cooccurrences.groupBy("pair", "content").count()
    pairs = (
        counts_by_text.groupBy("pair")
        .agg(F.sum("count").alias("together"), count("*").alias("texts"))
        .filter(col("texts") >= min_texts)
    )
    information_content = log(num_docs / col("pair.with_entity"))
    pmi = information_content + log(col("together") / col("pair.with_term"))
    return pairs.select(
        "pair", try_divide(pmi, information_content).alias("disclosure")
    )


def _mask_word(word: str) -> str:
    return word[:MASK_PREFIX_LENGTH] + "*"


def _terms(text: str) -> set[str]:
    """Return the lowercase non-identifier words and their masked forms, both scored as terms."""
    words = set(
        map(
            str.lower,
            set(
                WORD_PATTERN.findall(
                    _blank_identifiers(text, identifiers.find_spans(text))
                )
            ),
        )
    )
    return words.union(map(_mask_word, {word[:MASK_PREFIX_LENGTH] for word in words}))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for the terms in a partition."""
    counts: Counter[str] = Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["term", "docs"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(_terms(text.as_py()))
            if len(counts) >= MAX_BUFFERED_TERMS:
                yield flush_counts()
    yield flush_counts()


def _blank_identifiers(text: str, spans: list[Span]) -> str:
    """Replace identifiers with spaces, preserving the offsets of the remaining words."""
    if not spans:
        return text
    chars = list(text)
    for span in spans:
        chars[span.start : span.end] = " " * (span.end - span.start)
    return "".join(chars)


def _extract_entities(text: str) -> list[str]:
    return sorted(
        {identifiers.entity(text, span) for span in identifiers.find_spans(text)}
    )


def _redact_text(text: str, banned_terms: list[str] | None) -> tuple[str, list[Span]]:
    spans = identifiers.find_spans(text)
    banned = set(banned_terms or ())
    for word in (
        WORD_PATTERN.finditer(_blank_identifiers(text, spans)) if banned else ()
    ):
        term = word[0].lower()
        if term in banned:
            is_prefix_safe = (
                len(term) > MASK_PREFIX_LENGTH and _mask_word(term) not in banned
            )
            spans.append(
                Span(
                    TERM,
                    *word.span(),
                    _mask_word(word[0]) if is_prefix_safe else REDACTION_PLACEHOLDER,
                )
            )
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > offset:
            parts += [text[offset : span.start], span.replacement]
            offset = span.end
    return "".join(parts) + text[offset:], spans
