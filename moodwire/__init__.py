"""Headline sentiment on Spark: ingest news feeds, train a classifier, score and report."""

__version__ = "0.1.0"
