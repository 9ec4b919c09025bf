"""Resolve providers' source names and ids to a canonical outlet by URL host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from moodwire import storage
from moodwire.operators.joins import salted_join

HOST_PATTERN = r"(?i)\Ahttps?://([^/?#:]*)"


def resolve_source_aliases(headlines: DataFrame) -> DataFrame:
    """Map each ``source`` to its ``home_host`` and that host's most frequent source (``outlet``).

    The home host is the one with the most distinct URLs for the source. Hosts with a single URL,
    such as a placeholder shared by many outlets, are excluded. Ties are broken by ascending name.
    """
    host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")).alias("host")
    source_hosts = storage.materialize(
        headlines.filter(col("source") != "")
        .groupBy("source", "url")
        .count()
        .groupBy("source", host)
        .agg(
            F.sum("count").alias("sightings"),
            count("*").alias("urls"),
            F.min("url").alias("first_url"),
            F.max("url").alias("last_url"),
        )
    )
    hosts = source_hosts.groupBy("host").agg(
        (F.min("first_url") < F.max("last_url")).alias("is_site")
    )
    host_order = when(col("is_site"), struct(-col("urls"), "host"))
    sources = storage.materialize(
        salted_join(source_hosts, hosts, "host", "left")
        .groupBy("source")
        .agg(
            F.sum("sightings").alias("sightings"),
            min_by("host", host_order).alias("home_host"),
        )
    )
    outlets = sources.groupBy("home_host").agg(
        min_by("source", struct(-col("sightings"), "source")).alias("busiest"),
        F.sum("sightings").alias("total"),
    )
    return salted_join(sources, outlets, "home_host", "left").select(
        "source",
        "sightings",
        "home_host",
        coalesce("busiest", "source").alias("outlet"),
        coalesce("total", "sightings").alias("outlet_sightings"),
    )
