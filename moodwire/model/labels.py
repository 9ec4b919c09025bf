"""Training labels. The encoding is fixed, so a change in class balance cannot swap the classes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from moodwire.functions.sentiment import LABELS, POSITIVE
from moodwire.operators.joins import salted_join
from moodwire.operators.ordered import aggregate_preceding


def validate(labelled: DataFrame) -> DataFrame:
    """Add ``label`` and ``rejected``, which is ``bad_label``, ``no_text`` or null if valid."""
    label_str = col("label_str")
    label = when(label_str.isin(*LABELS), (label_str == POSITIVE).cast("int"))
    rejection_reason = when(label.isNull(), "bad_label").when(
        col("text").isNull(), "no_text"
    )
    return labelled.withColumns({"label": label, "rejected": rejection_reason})


def get_valid_examples(labelled: DataFrame) -> DataFrame:
    """Return the examples with non-null text and one of the two valid labels, adding ``label``."""
    valid_df = labelled.filter(col("text").isNotNull() & col("label_str").isin(*LABELS))
    return validate(valid_df).drop("rejected")


def get_rejected_examples(labelled: DataFrame) -> DataFrame:
    """Return the examples that fail validation, with the reason in ``rejected``."""
    return validate(labelled).filter(col("rejected").isNotNull())


def split_by_time(examples: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into examples labelled before ``cutoff`` and at or after it, dropping null timestamps."""
    before_cutoff = col("labelled_at") < cutoff
    return examples.filter(before_cutoff), examples.filter(~before_cutoff)


def with_frequency_index(labelled: DataFrame) -> DataFrame:
    """Add ``frequency_index``, the label's rank by descending frequency; null labels rank last.

    Labels are entered manually, so this does not assume low cardinality.
    """
    # Wrap the label in a struct to make the join key null-safe.
    keyed = labelled.withColumn("_label", struct("label_str"))
    negated_counts = keyed.groupBy("_label").agg((-count("*")).alias("rarity"))
    ranked = aggregate_preceding(
        negated_counts.withColumn("missing", col("_label.label_str").isNull()),
        group=[],
        order=["missing", "rarity", "_label"],
        place=(F.sum, lit(1)),
    )
    index = coalesce("place", lit(0)).cast("int").alias("frequency_index")
    return salted_join(keyed, ranked.select("_label", index), "_label").drop("_label")
