"""Allow and block rules for URLs, applied by a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and all keys that share a prefix
form an interval of the sorted keys. These intervals are nested or disjoint, so a single sweep over
the sorted rules and URLs needs only a stack of active rules. The first sweep finds the rule hosts
that match each URL's host, and the second finds the matching rule paths under each of those hosts.

The rules table can be any size; it is neither broadcast nor collected per host.
"""

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    translate,
    when,
)

from moodwire import storage
from moodwire.llm.columns import to_valid_utf8
from moodwire.operators.ordered import sample_boundaries, with_slice
from moodwire.session import shuffle_partitions

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
SORT_PREFIX_BYTES = 128
# This byte never occurs in UTF-8, so appending it gives an upper bound for all keys with a prefix.
INTERVAL_END = b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` of each input row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host, then
    to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Hosts are
    compared with A-Z lowercased and otherwise as written, including ports.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as
    empty; rules without a host or verdict are ignored. Null ids and duplicate rows are preserved.
    Other columns are ignored. Empty input produces empty output.
    """
    url = to_valid_utf8(url_col)
    urls = storage.materialize(
        pages.select(
            monotonically_increasing_id().alias("row"),
            col(id_col).alias("id"),
            _lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
    )
    rules = _canonicalize_rules(rules)
    host_matches = prefix_join(
        urls.select("row", _reverse_host("host").alias("key"), "path"),
        rules.select(col("site").alias("key"), col("site").alias("value")).distinct(),
    )
    path_matches = prefix_join(
        storage.materialize(
            host_matches.select("row", concat_ws("/", "value", "path").alias("key"))
        ),
        rules.select(concat_ws("/", "site", "path").alias("key"), "value"),
    )
    best_matches = path_matches.groupBy("row").agg(F.max("value").alias("winner"))
    return urls.join(best_matches, "row", "left").select(
        col("id").alias(id_col),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def prefix_join(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``df`` to the ``value`` of every row in ``prefixes`` that prefixes its key.

    Both inputs have a string ``key``. ``df`` also has a non-negative ``row`` number, which is used
    to spread a hot key over several range partitions. Each prefix is replicated to every partition
    that its interval overlaps.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    events = df.unionByName(
        prefixes.withColumn("row", lit(-1)), allowMissingColumns=True
    )
    events = events.withColumn("key", col("key").cast("binary"))
    events = events.withColumn("head", substring("key", 1, SORT_PREFIX_BYTES))
    boundaries = sample_boundaries(events, ["head", "row"], num_partitions)

    upper_bound = when(col("row") < 0, concat("head", lit(INTERVAL_END))).otherwise(
        col("head")
    )
    bounded = with_slice(events, boundaries, "first").withColumn("head", upper_bound)
    bounded = with_slice(bounded, boundaries, "last")
    sorted_events = (
        bounded.withColumn("range", explode(sequence("first", "last")))
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("key", "row")
        .select(*df.columns, "value")
    )
    return sorted_events.mapInArrow(
        _sweep_prefix_matches, sorted_events.drop("key").schema
    )


def _sweep_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    active: list[tuple[bytes, object]] = []
    for batch in batches:
        matched_indices, values = [], []
        for index, (key, row) in enumerate(
            zip(batch["key"].to_pylist(), batch["row"].to_pylist())
        ):
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if row < 0:
                active.append((key, batch["value"][index].as_py()))
            else:
                matched_indices += [index] * len(active)
                values += [value for _, value in active]
        matched_rows = batch.drop_columns(["key", "value"]).take(
            pa.array(matched_indices, pa.int64())
        )
        yield matched_rows.append_column("value", pa.array(values, batch["value"].type))


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``site`` and ``path``. The rule with the greatest ``value`` has priority."""
    valid_rules = rules.select(
        _lower_ascii(to_valid_utf8("host")).alias("host"),
        to_valid_utf8("path").alias("path"),
        "verdict",
    ).filter(col("host").rlike("^[^/]+$") & col("verdict").isNotNull())
    rule = concat("host", "path")
    priority = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
    )
    return valid_rules.groupBy(_reverse_host("host").alias("site"), "path").agg(
        F.max(priority).alias("value")
    )


def _reverse_host(host: str) -> Column:
    """Map ``www.example.com`` to ``com.example.www.``; the final dot avoids matching ``com.examples.``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
