"""Search-term reports: frequent terms, terms before tickets, what searches lead to and which articles answer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpwise.functions.terms import fold_term
from helpwise.functions.timeparse import gap_seconds, strict_event_time
from helpwise.operators import cleaning
from helpwise.operators.sequence import carry_marker, running_position, sessions
from helpwise.params import DEFAULT, READ, TICKET
from helpwise.plans.deflection import load_verdicts
from helpwise.session import work_root
from helpwise.sources import tables

SEARCH = "s"


def search_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each search line with its folded term (empty terms dropped)."""
    lines = cleaning.distinct_lines(tables.faq_events(spark, folder).where(F.col("type") == SEARCH))
    return lines.select("uid", "ts", fold_term("eid").alias("term")).where(F.col("term").isNotNull())


def _ranked(df: DataFrame, by: str, top: int) -> DataFrame:
    """Top rows by ``by`` descending, then term in binary order, numbered from 1."""
    order = [F.col(by).desc(), F.col("term").asc()]
    return df.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_search_terms(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The most frequent folded search terms with their searches and searchers."""
    per = search_lines(spark, folder).groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("uid").alias("users")
    )
    return _ranked(per, "searches", top).select("rank", "term", "searches", "users")


def search_term_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Terms making up at least ``share`` of all searches.

    The per-term counts come from one partial-then-final aggregate, so they
    are exact (well inside any error bound) and cost a single shuffle of one
    row per term and task; the threshold is a scalar over that small result.
    """
    per = search_lines(spark, folder).groupBy("term").agg(F.count(F.lit(1)).alias("searches_estimate"))
    total = per.agg(F.sum("searches_estimate")).scalar()
    return per.where(F.col("searches_estimate") >= total * F.lit(share)).select("term", "searches_estimate")


def search_terms_before_ticket(spark: SparkSession, folder: str, top: int = 50,
                               window_seconds: int = 600) -> DataFrame:
    """Terms most often searched by a visitor in the ten minutes before a ticket.

    A ticket at t counts for a term when the same visitor searched it in
    [t - window, t], i.e. when t lies in the union of the intervals
    [s, s + window] over that visitor's searches s of the term.  Searches are
    chained per (visitor, term) into disjoint intervals (a new one starts
    after a silence longer than the window), and the tickets inside an
    interval [a, b] are counted as the visitor's ticket position at b minus
    the position just before a.  Both positions come from carrying the latest
    ticket forward through the visitor's time-ordered sequence, so no ticket
    is ever paired with a search, and every step is partitioned by (visitor,
    time slice), which spreads even a shared id over many tasks.
    """
    slice_seconds = DEFAULT.slice_seconds
    lines = cleaning.distinct_lines(
        tables.faq_events(spark, folder).where(F.col("type").isin(SEARCH, TICKET) & F.col("uid").isNotNull())
    ).select(
        "uid", "eid", "type", strict_event_time("ts").alias("eventTime"),
        F.when(F.col("type") == SEARCH, fold_term("eid")).alias("term"),
    ).where(F.col("eventTime").isNotNull())
    # The steps below branch several times over these rows; store them once
    # (searches and tickets only, terms already folded) in the shared
    # checkpoint folder instead of re-reading and re-folding per branch.
    work_root(spark)
    lines = lines.checkpoint(eager=True)
    searches = (
        lines.where(F.col("type") == SEARCH)
        .select(F.struct("uid", "term").alias("_vt"), "eventTime")
        .where(F.col("_vt.term").isNotNull())
    )
    chained = sessions(searches, window_seconds, key="_vt", slice_seconds=slice_seconds)
    intervals = chained.groupBy("_vt", "session_start").agg(F.max("eventTime").alias("_last"))
    # Interval ends as probes: the start sorts before tickets of its second
    # (exclusive), the end after them (inclusive).
    probes = intervals.select(
        F.col("_vt.uid").alias("uid"), F.col("_vt.term").alias("term"),
        F.explode(F.array(
            F.struct(F.col("session_start").alias("eventTime"), F.lit(0).alias("_ord"), F.lit(-1).alias("_sign")),
            F.struct(
                (F.col("_last") + F.make_dt_interval(secs=F.lit(window_seconds))).alias("eventTime"),
                F.lit(2).alias("_ord"), F.lit(1).alias("_sign"),
            ),
        )).alias("_p"),
    ).select("uid", "term", "_p.*", F.lit(None).cast("bigint").alias("_pos"))
    tickets = running_position(
        lines.where(F.col("type") == TICKET).select("uid", "eventTime", "eid").distinct(),
        "_pos", order=("eventTime", "eid"), slice_seconds=slice_seconds,
    ).select("uid", F.lit(None).cast("string").alias("term"), "eventTime", F.lit(1).alias("_ord"),
             F.lit(0).alias("_sign"), "_pos")
    marker = F.when(F.col("_ord") == 1, F.struct("eventTime", "_ord", "_pos"))
    tagged = carry_marker(
        probes.unionByName(tickets), marker, "_seen", order=("eventTime", "_ord"), slice_seconds=slice_seconds
    ).where(F.col("_ord") != 1)
    per_term = tagged.groupBy("term").agg(
        F.sum(F.col("_sign") * F.coalesce(F.col("_seen._pos"), F.lit(0))).cast("bigint").alias("tickets_after")
    ).where(F.col("tickets_after") >= 1)
    return _ranked(per_term, "tickets_after", top).select("rank", "term", "tickets_after")


def search_outcomes(spark: SparkSession, folder: str, window_seconds: int = 600) -> DataFrame:
    """Per term, how many searches led to a read, to a ticket or to neither.

    What counts is the visitor's first read or ticket in the same second or up
    to ten minutes later.  Searches are counted per typed text before they are
    folded, so each text is folded once however often it was typed.
    """
    place = F.when(F.col("type") == SEARCH, 0).when(F.col("type") == READ, 1).otherwise(2)
    lines = cleaning.distinct_lines(
        tables.faq_events(spark, folder).where(F.col("type").isin(SEARCH, READ, TICKET) & F.col("uid").isNotNull())
    ).select(
        "uid", strict_event_time("ts").alias("eventTime"), place.alias("_ord"), F.when(F.col("type") == SEARCH, F.col("eid")).alias("typed"),
    ).where(F.col("eventTime").isNotNull())
    marker = F.when(F.col("_ord") > 0, F.struct("eventTime", "_ord"))
    tagged = carry_marker(lines, marker, "_then", order=("eventTime", "_ord"), slice_seconds=DEFAULT.slice_seconds, forward=False)
    near = F.coalesce(gap_seconds("eventTime", "_then.eventTime") <= window_seconds, F.lit(False))
    per_text = tagged.where(F.col("_ord") == 0).groupBy("typed").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(near & (F.col("_then._ord") == 1)).alias("to_read"),
        F.count_if(near & (F.col("_then._ord") == 2)).alias("to_ticket"),
        F.count_if(~near).alias("unanswered"),
    )
    counts = ["searches", "to_read", "to_ticket", "unanswered"]
    terms = per_text.select(fold_term("typed").alias("term"), *counts).where(F.col("term").isNotNull())
    return terms.groupBy("term").agg(*(F.sum(c).alias(c) for c in counts))


def search_result_ranking(spark: SparkSession, folder: str, top: int = 10, window_seconds: int = 600) -> DataFrame:
    """Per term, the articles on offer whose reads after a search most often settled the matter.

    A scored read belongs to the visitor's latest search up to ten minutes
    before it; where that second holds several searches, once to each term.
    """
    searches = search_lines(spark, folder).withColumn("eventTime", strict_event_time("ts")).where(
        F.col("uid").isNotNull() & F.col("eventTime").isNotNull()
    ).groupBy("uid", "eventTime").agg(F.collect_set("term").alias("terms"))
    reads = load_verdicts(spark, folder).select("uid", "eventTime", "eid", "SDefCount", "FDefCount")
    both = reads.withColumn("_ord", F.lit(1)).unionByName(searches.withColumn("_ord", F.lit(0)), allowMissingColumns=True)
    marker = F.when(F.col("_ord") == 0, F.struct("eventTime", "_ord", "terms"))
    tagged = carry_marker(both, marker, "_search", order=("eventTime", "_ord"), slice_seconds=DEFAULT.slice_seconds)
    found = tagged.where((F.col("_ord") == 1) & (gap_seconds("_search.eventTime", "eventTime") <= window_seconds))
    per = found.select("eid", "SDefCount", "FDefCount", F.explode("_search.terms").alias("term")).groupBy("term", "eid").agg(
        F.sum("SDefCount").alias("successful"), F.sum("FDefCount").alias("failed")
    )
    offered = tables.faq_articles(spark, folder).where(F.col("retired_at").isNull()).select("eid")
    best = Window.partitionBy("term").orderBy(F.desc("successful"), "failed", "eid")
    return (
        per.where(F.col("successful") >= 1).join(offered, "eid", "left_semi")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("term", "rank", "eid", "successful", "failed")
    )
