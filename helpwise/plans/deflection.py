"""Core jobs: cleaning, quarantine, verdicts and the five-minute rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpwise.operators import cleaning, rollup, scoring
from helpwise.params import DEFAULT, ScoringParams
from helpwise.sources import tables


def load_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(tables.faq_events(spark, folder))


def load_verdicts(spark: SparkSession, folder: str, params: ScoringParams = DEFAULT) -> DataFrame:
    return scoring.deflection_verdicts(load_clean_events(spark, folder), params)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, scoreable reads and tickets from the raw activity lines."""
    return load_clean_events(spark, folder)


def bad_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read and ticket lines that cannot be scored, with the reason."""
    return cleaning.bad_event_rows(tables.faq_events(spark, folder))


def deflection_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and successful deflections, one per scored read."""
    return load_verdicts(spark, folder)


def deflection_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Successes and failures per FAQ and five-minute window of the read."""
    return rollup.deflection_rollup(load_verdicts(spark, folder))


def event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded lines without the copies re-delivered files leave."""
    return cleaning.event_dedup(tables.faq_events(spark, folder))
