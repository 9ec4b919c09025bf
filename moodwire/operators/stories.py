"""Analyses of headlines before deduplication: first reports, revision history and story groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct

from moodwire import storage
from moodwire.functions.times import MICROS_PER_SECOND, micros_between
from moodwire.operators.components import connected_components
from moodwire.operators.joins import salted_join
from moodwire.operators.ordered import aggregate_preceding
from moodwire.operators.titles import with_title_key


def first_reports(headlines: DataFrame) -> DataFrame:
    """Count how often each source reported a shared title first, and compute its mean lag."""
    reports = storage.materialize(
        with_title_key(
            headlines.filter(col("ingested_at").isNotNull() & (col("source") != ""))
        )
        .groupBy("title_key", "source")
        .agg(F.min("ingested_at").alias("reported_at"))
    )
    shared_titles = (
        reports.groupBy("title_key")
        .agg(F.min("reported_at").alias("broke_at"), count("*").alias("sources"))
        .filter(col("sources") > 1)
    )
    lag_micros = micros_between("broke_at", "reported_at")
    return (
        salted_join(reports, shared_titles, "title_key", "left")
        .groupBy("source")
        .agg(
            count("*").alias("titles"),
            count("broke_at").alias("shared_titles"),
            count_if(lag_micros == 0).alias("first_reports"),
            avg(lag_micros / MICROS_PER_SECOND).alias("mean_lag_seconds"),
        )
    )


def build_revision_history(headlines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history for every URL whose title changed.

    A version is a run of consecutive rows with the same title. It is closed by the start of the
    next version, or by a sentinel row after the URL's last row. The difference between the start
    and end positions is the version's occurrence count.
    """
    valid_rows = headlines.filter(col("ingested_at").isNotNull() & (col("url") != ""))
    occurrences = with_title_key(valid_rows).select(
        "url", "ingested_at", "seq", "title_key"
    )
    sentinel_rows = storage.materialize(
        occurrences.groupBy("url")
        .agg(
            count("*").alias("place"),
            (F.min("title_key") < F.max("title_key")).alias("edited"),
        )
        .filter("edited")
        .drop("edited")
    )
    title_changes = _find_title_changes(
        salted_join(occurrences, sentinel_rows, "url", "left_semi")
    )
    versions = aggregate_preceding(
        title_changes.unionByName(sentinel_rows, allowMissingColumns=True),
        group=["url"],
        order=["place"],
        version_no=(F.sum, lit(1)),
        start=(F.max, struct("place", "title_key", "ingested_at")),
    )
    return versions.filter(col("start").isNotNull()).select(
        "url",
        col("version_no").cast("int"),
        "start.title_key",
        col("start.ingested_at").alias("valid_from"),
        col("ingested_at").alias("valid_to"),
        (col("place") - col("start.place")).alias("sightings"),
    )


def group_titles_by_story(headlines: DataFrame) -> DataFrame:
    """Assign each title to a story: a connected component of titles linked by shared URLs.

    A title's node ID is its minimum ``seq``. Titles that share a URL are linked only to the lowest
    node among them, so the graph has at most one edge per distinct (title, URL) pair.
    """
    title_urls = storage.materialize(
        with_title_key(headlines)
        .groupBy("title_key", "url")
        .agg(F.min("seq").alias("seq"), count("*").alias("sightings"))
    )
    nodes = storage.materialize(
        title_urls.groupBy("title_key").agg(
            F.min("seq").alias("node"), F.sum("sightings").alias("sightings")
        )
    )
    url_nodes = storage.materialize(
        salted_join(title_urls.filter(col("url") != ""), nodes, "title_key").select(
            "url", "node"
        )
    )
    hubs = url_nodes.groupBy("url").agg(
        F.min("node").alias("hub"), count("*").alias("titles")
    )
    edges = salted_join(url_nodes, hubs.filter(col("titles") > 1), "url").select(
        "hub", "node"
    )
    components = connected_components(edges.toDF("left", "right"))

    members = storage.materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    stories = members.groupBy("component").agg(
        F.min("node").alias("story_id"),
        count("*").alias("story_titles"),
        F.sum("sightings").alias("story_sightings"),
    )
    return salted_join(members, stories, "component").drop(
        "component", "node", "sightings"
    )


def _find_title_changes(occurrences: DataFrame) -> DataFrame:
    """Return the first row of each version, with its 0-based position per URL as ``place``."""
    numbered = aggregate_preceding(
        occurrences,
        group=["url"],
        order=["ingested_at", "seq"],
        place=(F.sum, lit(1)),
        previous=(F.max, struct("ingested_at", "seq", "title_key")),
    )
    title_changed = ~col("title_key").eqNullSafe(col("previous.title_key"))
    changes = numbered.filter(title_changed).fillna(0, "place")
    return changes.select("url", "place", "title_key", "ingested_at")
