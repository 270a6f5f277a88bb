"""Approximate reports: distinct counts and quantiles from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are built per task and merged, so the shuffle
carries one small sketch per group and task whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.functions.timeparse import strict_event_time, utc_day
from helpwise.operators import scoring
from helpwise.params import READ
from helpwise.plans.deflection import load_clean_events
from helpwise.plans.reports import user_sessions
from helpwise.sources import tables

# Relative standard deviation of the distinct-count sketches and the accuracy
# of the quantile summaries (rank error about 1 / accuracy of the group size).
# Readers have a sketch for each FAQ and day, so theirs is the smaller one.
READERS_RSD = 0.015
USERS_RSD = 0.005
QUANTILE_ACCURACY = 10000


def approx_distinct_readers_per_faq(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct readers per FAQ and UTC day."""
    reads = load_clean_events(spark, folder).where(F.col("type") == READ)
    return reads.groupBy(utc_day("eventTime").alias("day"), "eid").agg(
        F.approx_count_distinct("uid", READERS_RSD).alias("readers")
    )


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active visitors per UTC day, all event types."""
    ev = tables.faq_events(spark, folder).where(F.col("uid").isNotNull()).select(
        "uid", strict_event_time("ts").alias("eventTime")
    ).where(F.col("eventTime").isNotNull())
    return ev.groupBy(utc_day("eventTime").alias("day")).agg(
        F.approx_count_distinct("uid", USERS_RSD).alias("users")
    )


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of read-to-ticket gaps per issue type."""
    g = scoring.read_ticket_gaps(load_clean_events(spark, folder)).where(F.col("gap_seconds") <= 600)
    q = F.percentile_approx("gap_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return g.groupBy(F.col("ticket_eid").alias("issue_eid")).agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("_q")
    ).select(
        "issue_eid", "pairs",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_seconds"),
    )


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of 30-minute-session duration per day."""
    s = user_sessions(spark, folder).select(
        utc_day("session_start").alias("day"),
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("duration"),
    )
    q = F.percentile_approx("duration", [0.5, 0.95], QUANTILE_ACCURACY)
    return s.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "day", "sessions",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p95_seconds"),
    )

