"""Deflection scoring in event time, independent of how input was batched.

For each read, take the same visitor's next read or ticket (in the order of
``sequence.EVENT_ORDER``):

==============================================  =========================
next event                                      verdict
==============================================  =========================
none, or more than ``idle_seconds`` later       success by silence
ticket, truncated whole-minute gap <= threshold  failed deflection
ticket, otherwise                               success by a late ticket
read within ``idle_seconds``                    no verdict
==============================================  =========================

Only the last read before a ticket or a silence gets a verdict, and it is
dated and attributed to the read.  Repeated identical rows never change the
verdicts: a read followed by its own copy yields nothing and the copy is
scored as the original would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpwise.functions.timeparse import gap_seconds
from helpwise.operators.sequence import next_within, with_neighbours
from helpwise.params import DEFAULT, READ, TICKET, ScoringParams

def next_event(clean: DataFrame, params: ScoringParams = DEFAULT, distinct: bool = False) -> DataFrame:
    """Clean events with ``next`` (eventTime, eid, type) of the same visitor.

    With ``distinct``, identical events count once.
    """
    return with_neighbours(
        clean.select("uid", "eventTime", "eid", "type"), slice_seconds=params.slice_seconds,
        distinct=distinct, most_rows=params.slice_rows,
    )


def next_in_time(clean: DataFrame, params: ScoringParams = DEFAULT, distinct: bool = False) -> DataFrame:
    """Clean events with ``next`` of the same visitor, null where the idle timeout ends before it."""
    return next_within(
        clean.select("uid", "eventTime", "eid", "type"), params.idle_seconds,
        slice_seconds=params.slice_seconds, distinct=distinct,
    )


def next_gap() -> Column:
    return gap_seconds(F.col("eventTime"), F.col("next.eventTime"))


def score_reads(paired: DataFrame, params: ScoringParams = DEFAULT,
                threshold_minutes: Column | int | None = None) -> DataFrame:
    """Verdict rows from reads paired with their next event."""
    threshold = params.threshold_minutes if threshold_minutes is None else threshold_minutes
    gap = next_gap()
    idle = F.col("next").isNull() | (gap > params.idle_seconds)
    ticketed = ~idle & (F.col("next.type") == TICKET)
    failed = ticketed & (F.floor(gap / 60) <= threshold)
    return (
        paired.where((F.col("type") == READ) & (idle | ticketed))
        .select(
            F.when(failed, 1).otherwise(0).alias("FDefCount"),
            F.when(failed, 0).otherwise(1).alias("SDefCount"),
            F.when(idle, F.col("eid")).otherwise(F.col("next.eid")).alias("currentEid"),
            F.when(idle, F.col("eventTime")).otherwise(F.col("next.eventTime")).alias("currentEventTime"),
            "eid",
            "eventTime",
            "uid",
        )
    )


def deflection_verdicts(clean: DataFrame, params: ScoringParams = DEFAULT) -> DataFrame:
    """One verdict per scored read (key: uid, eventTime)."""
    return score_reads(next_in_time(clean, params), params)


def outcome() -> Column:
    """``failed``, ``late_ticket`` or ``timeout`` for a verdict row."""
    return (
        F.when(F.col("FDefCount") == 1, "failed")
        .when(F.col("currentEventTime") != F.col("eventTime"), "late_ticket")
        .otherwise("timeout")
    )


def is_timeout() -> Column:
    return (F.col("SDefCount") == 1) & (F.col("currentEventTime") == F.col("eventTime"))


def read_ticket_gaps(clean: DataFrame, params: ScoringParams = DEFAULT) -> DataFrame:
    """Every read directly followed by a ticket, with the gap (no limit)."""
    gap = next_gap()
    return next_event(clean, params).where(
        (F.col("type") == READ) & (F.col("next.type") == TICKET)
    ).select(
        "uid",
        F.col("eid").alias("read_eid"),
        F.col("eventTime").alias("read_time"),
        F.col("next.eid").alias("ticket_eid"),
        F.col("next.eventTime").alias("ticket_time"),
        gap.cast("bigint").alias("gap_seconds"),
        F.floor(gap / 60).cast("bigint").alias("gap_minutes"),
    )


def user_event_pairs(clean: DataFrame, params: ScoringParams = DEFAULT) -> DataFrame:
    """Each read or ticket with the same visitor's previous one."""
    d = with_neighbours(
        clean.select("uid", "eventTime", "eid", "type"),
        slice_seconds=params.slice_seconds, nxt=None, prev="prev", most_rows=params.slice_rows,
    )
    return d.select(
        "uid", "eventTime", "eid", "type",
        F.col("prev.eventTime").alias("prev_eventTime"),
        F.col("prev.eid").alias("prev_eid"),
        F.col("prev.type").alias("prev_type"),
    )


def user_last_action(clean: DataFrame) -> DataFrame:
    """Each visitor's last read or ticket: the state scoring carries forward.

    ``max_by`` over the order key is an algebraic aggregate, so a hot visitor
    is reduced map-side before the shuffle.
    """
    last = F.max(F.struct("eventTime", "type", "eid"))
    return clean.groupBy("uid").agg(last.alias("_last")).select(
        "uid",
        F.col("_last.eid").alias("prevEid"),
        F.col("_last.type").alias("prevActionType"),
        F.col("_last.eventTime").alias("ts"),
    )


def pending_reads(clean: DataFrame, cutoff: Column | None = None,
                  params: ScoringParams = DEFAULT) -> DataFrame:
    """Visitors whose last event by the cut-off is a read still inside the timeout.

    The default cut-off is the latest clean event time, a scalar subquery.
    """
    if cutoff is None:
        cutoff = clean.agg(F.max("eventTime")).scalar()
    cut = cutoff.cast("timestamp")
    last = user_last_action(clean.where(F.col("eventTime") <= cut))
    return last.where(
        (F.col("prevActionType") == READ)
        & (F.unix_seconds(cut) - F.unix_seconds("ts") <= params.idle_seconds)
    ).select("uid", F.col("prevEid").alias("eid"), F.col("ts").alias("eventTime"))
