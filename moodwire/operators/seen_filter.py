"""A blocked Bloom filter of titles, stored as a table so it can scale beyond one machine.

All bits for a title fall in one 64-bit word, so building the filter is a single ``bit_or``
aggregation and probing it is a single join on the word index.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from moodwire.operators.titles import with_title_key

# About 21 filter bits per title, giving a 0.2% false positive rate.
TITLES_PER_WORD = 3
BITS_PER_TITLE = 7


def build_bloom_filter(headlines: DataFrame) -> DataFrame:
    """Build the filter: ``bits`` for each non-empty ``word``, plus the total word count ``words``."""
    hashes = with_title_key(headlines).select(_title_hash())
    num_titles = hashes.agg(approx_count_distinct("title_hash")).first()[0]
    num_words = num_titles // TITLES_PER_WORD + 1
    return (
        hashes.groupBy(_word_index(num_words))
        .agg(bit_or(_bit_mask()).alias("bits"))
        .withColumn("words", lit(num_words).cast("long"))
    )


def maybe_seen(headlines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct ``title_key`` with a ``maybe_seen`` flag that has no false negatives."""
    first_row = bloom_filter.select("words").first()
    hashes = (
        with_title_key(headlines)
        .select("title_key")
        .distinct()
        .select("*", _title_hash())
    )
    probes = hashes.select(
        "*",
        _word_index(first_row["words"] if first_row else 1),
        _bit_mask().alias("mask"),
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probes.join(bloom_filter, "word", "left").select(
        "title_key", all_bits_set.alias("maybe_seen")
    )


def _title_hash() -> Column:
    return xxhash64("title_key").alias("title_hash")


def _word_index(num_words: int) -> Column:
    return pmod("title_hash", lit(num_words)).alias("word")


def _bit_mask() -> Column:
    positions = (
        pmod(F.hash("title_hash", lit(i)), lit(64)) for i in range(BITS_PER_TITLE)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
