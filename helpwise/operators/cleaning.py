"""From raw activity lines to typed reads and tickets.

A line is classified once by a single JVM-side expression, so cleaning,
quarantine and the per-file quality report all agree on the same rules:

* ``blank``: ts, uid, eid and type are all null (trailing empty lines).
* ``type_variant``: type is not exactly ``f`` or ``i`` but becomes one after
  trimming white space and lower-casing (``F``, `` f``, ``i ``).
* ``bad_ts``: a read or ticket whose ts is missing or not exactly
  ``yyyy-MM-dd HH:mm:ss`` naming a real date and time.
* ``null_uid``: a read or ticket without a visitor id.
* ``ignored``: any other type (page views, searches, ...); not an error.
* ``clean``: a read or ticket that can be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpwise.functions.timeparse import strict_event_time
from helpwise.params import READ, TICKET

SCORED_TYPES = (READ, TICKET)
REJECT_REASONS = ("blank", "type_variant", "bad_ts", "null_uid")

# Lines of one file that are sent to a task together, so that a very long file is dealt to many.
LINES_PER_BLOCK = 10_000


def is_blank() -> Column:
    return F.col("ts").isNull() & F.col("uid").isNull() & F.col("eid").isNull() & F.col("type").isNull()


def folded_type(c: Column) -> Column:
    """Type code with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def line_status(event_time: Column | None = None) -> Column:
    """The first rule a raw line meets: a reason, ``ignored`` or ``clean``."""
    typ = F.col("type")
    exact = typ.isin(*SCORED_TYPES)
    t = strict_event_time("ts") if event_time is None else event_time
    return (
        F.when(is_blank(), "blank")
        .when(~exact & folded_type(typ).isin(*SCORED_TYPES), "type_variant")
        .when(~exact | typ.isNull(), "ignored")
        .when(t.isNull(), "bad_ts")
        .when(F.col("uid").isNull(), "null_uid")
        .otherwise("clean")
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Typed reads and tickets: ``eventTime, uid, eid, type``.

    The exact type test runs first on the stored column, so it reaches the
    Parquet scan as a pushed ``IN`` filter; the time is parsed once.  Values
    are copied unchanged and repeated lines stay repeated.
    """
    return (
        raw.where(F.col("type").isin(*SCORED_TYPES) & F.col("uid").isNotNull())
        .select(strict_event_time("ts").alias("eventTime"), "uid", "eid", "type")
        .where(F.col("eventTime").isNotNull())
    )


def bad_event_rows(raw: DataFrame) -> DataFrame:
    """Rejected read and ticket lines with the first reason that applies."""
    return (
        raw.select("src_file", "line_no", "ts", "uid", "eid", "type", line_status().alias("reason"))
        .where(F.col("reason").isin(*REJECT_REASONS))
    )


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One copy of each loaded line, keyed by (src_file, line_no).

    Re-delivered files leave identical copies of their lines, seldom in the
    same part of the table.  So lines are dealt out first, in blocks of their
    file, and sorted only there: to look for copies before that would sort the
    whole input of each scan task in memory and remove almost nothing.
    """
    blocks = raw.withColumn("_block", F.floor(F.col("line_no") / LINES_PER_BLOCK)).repartition("src_file", "_block")
    return blocks.dropDuplicates(["src_file", "_block", "line_no"]).drop("_block")


def event_dedup(raw: DataFrame) -> DataFrame:
    """Non-blank lines, one row per (src_file, line_no), values unchanged."""
    return distinct_lines(raw.where(~is_blank())).select(
        "src_file", "line_no", "ts", "uid", "eid", "type"
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Clean reads and tickets from one copy of each loaded line."""
    return clean_events(distinct_lines(raw.where(F.col("type").isin(*SCORED_TYPES))))


def unique_events(clean: DataFrame) -> DataFrame:
    """Clean events with identical rows counted once."""
    return clean.dropDuplicates(["uid", "eventTime", "eid", "type"])
