"""Reports over verdicts, events and the catalogs.

Every report aggregates as early as it can: verdicts are summed per FAQ or
per visitor before they meet a catalog or a profile, so joins carry one row
per key instead of one per event, and a visitor with a huge share of the
traffic (a shared id) is reduced map-side before any shuffle.  Catalog joins
are left to the optimizer: adaptive execution broadcasts a side only after
measuring it against the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpwise.functions.timeparse import gap_seconds, strict_event_time, utc_day
from helpwise.operators import cleaning, profiles, rollup, scoring
from helpwise.operators.sequence import carry_marker, sessions, with_neighbours
from helpwise.operators.skew import salted_join
from helpwise.params import DEFAULT, READ, TICKET
from helpwise.plans.deflection import load_clean_events, load_verdicts
from helpwise.session import stored, work_root
from helpwise.sources import tables


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("success_rate", F.col("successful") / F.col("verdicts"))


def _per_key_totals(verdicts: DataFrame, *keys: str) -> DataFrame:
    return verdicts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.sum("SDefCount").cast("bigint").alias("successful"),
        F.sum("FDefCount").cast("bigint").alias("failed"),
    )


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.current_profiles(tables.site_users(spark, folder))


# --- verdict reports -------------------------------------------------------


def faq_deflection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts, successes, failures and success rate per FAQ, with title and category."""
    per_faq = _per_key_totals(load_verdicts(spark, folder), "eid")
    catalog = tables.faq_articles(spark, folder).select("eid", "title", "category")
    return _rate(per_faq.join(catalog, "eid", "left")).select(
        "eid", "title", "category", "verdicts", "successful", "failed", "success_rate"
    )


def category_deflection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Deflection outcomes per FAQ category (unknown ids and null categories together)."""
    per_faq = _per_key_totals(load_verdicts(spark, folder), "eid")
    catalog = tables.faq_articles(spark, folder).select("eid", "category")
    joined = per_faq.join(catalog, "eid", "left")
    out = joined.groupBy("category").agg(
        F.count("eid").alias("faqs"),
        F.sum("verdicts").cast("bigint").alias("verdicts"),
        F.sum("successful").cast("bigint").alias("successful"),
        F.sum("failed").cast("bigint").alias("failed"),
    )
    return _rate(out).select("category", "faqs", "verdicts", "successful", "failed", "success_rate")


def _by_profile_attribute(spark: SparkSession, folder: str, name: str, attribute) -> DataFrame:
    per_user = _per_key_totals(load_verdicts(spark, folder), "uid")
    prof = _profiles(spark, folder).select("uid", attribute.alias(name))
    joined = per_user.join(prof, "uid", "left")
    out = joined.groupBy(name).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("verdicts").cast("bigint").alias("verdicts"),
        F.sum("successful").cast("bigint").alias("successful"),
        F.sum("failed").cast("bigint").alias("failed"),
    )
    return _rate(out).select(name, "users", "verdicts", "successful", "failed", "success_rate")


def deflection_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Deflection outcomes per plan of the visitor's current profile."""
    return _by_profile_attribute(spark, folder, "plan", F.col("plan"))


def deflection_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Deflection outcomes per country (trimmed, upper case) of the current profile."""
    return _by_profile_attribute(spark, folder, "country", F.upper(F.trim(F.col("country"))))


def daily_deflection_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily verdicts, successes, failures, success rate and visitors, by the read's UTC date."""
    v = load_verdicts(spark, folder).withColumn("day", utc_day("eventTime"))
    out = v.groupBy("day").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.sum("SDefCount").cast("bigint").alias("successful"),
        F.sum("FDefCount").cast("bigint").alias("failed"),
        F.countDistinct("uid").alias("users"),
    )
    return _rate(out).select("day", "verdicts", "successful", "failed", "success_rate", "users")


def deflection_rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The per-FAQ rollup with one-day windows."""
    return rollup.deflection_rollup(load_verdicts(spark, folder), "1 day")


def sliding_deflection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Successes and failures over one-hour windows sliding by five minutes."""
    return rollup.sliding_rollup(load_verdicts(spark, folder)).select("window", "successful", "failed")


def faq_failure_leaderboard(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per day, the FAQs whose reads most often failed to prevent a ticket."""
    v = load_verdicts(spark, folder).withColumn("day", utc_day("eventTime"))
    per = v.groupBy("day", "eid").agg(
        F.sum("FDefCount").cast("bigint").alias("failed"), F.count(F.lit(1)).alias("verdicts")
    ).where(F.col("failed") >= 1)
    w = Window.partitionBy("day").orderBy(F.col("failed").desc(), F.col("eid").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("day", "rank", "eid", "failed", "verdicts")
    )


def faq_to_issue_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per (FAQ, ticket type), and whether the FAQ is meant for that issue."""
    v = load_verdicts(spark, folder).where(F.col("FDefCount") == 1)
    pairs = v.groupBy(F.col("eid").alias("faq_eid"), F.col("currentEid").alias("issue_eid")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    catalog = tables.faq_articles(spark, folder).select(F.col("eid").alias("faq_eid"), "related_issue")
    return pairs.join(catalog, "faq_eid", "left").select(
        "faq_eid", "issue_eid", "failures",
        F.coalesce(F.col("related_issue") == F.col("issue_eid"), F.lit(False)).alias("related"),
    )


def verdict_outcome_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Daily verdicts by outcome: failed, late ticket, silence."""
    v = load_verdicts(spark, folder)
    return v.groupBy(utc_day("eventTime").alias("day"), scoring.outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("verdicts"), F.countDistinct("uid").alias("users")
    )


def hourly_deflection_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Deflection outcomes by UTC hour of the read, pooled over days."""
    out = _per_key_totals(
        load_verdicts(spark, folder).withColumn("hour_of_day", F.hour("eventTime")), "hour_of_day"
    )
    return _rate(out).select("hour_of_day", "verdicts", "successful", "failed", "success_rate")


def user_deflection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: verdicts, successes, failures, last scored read and current plan."""
    v = load_verdicts(spark, folder)
    per_user = v.groupBy("uid").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.sum("SDefCount").cast("bigint").alias("successful"),
        F.sum("FDefCount").cast("bigint").alias("failed"),
        F.max("eventTime").alias("last_read"),
    )
    prof = _profiles(spark, folder).select("uid", "plan")
    return per_user.join(prof, "uid", "left").select(
        "uid", "verdicts", "successful", "failed", "last_read", "plan"
    )


def deflection_by_signup_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Deflection outcomes by how long the visitor had been signed up at the read.

    Each verdict needs its own read time against the sign-up time, so the
    join is per verdict; a salted join splits any visitor holding a large
    share of the verdicts over many tasks.
    """
    v = load_verdicts(spark, folder)
    prof = _profiles(spark, folder).select("uid", "signup_at")
    j = salted_join(v, prof, "uid")
    secs = gap_seconds(F.col("signup_at"), F.col("eventTime"))
    days = F.floor(secs / 86400)
    bucket = (
        F.when(F.col("signup_at").isNull(), "unknown")
        .when(F.col("eventTime") < F.col("signup_at"), "before_signup")
        .when(days <= 7, "0-7")
        .when(days <= 90, "8-90")
        .when(days <= 365, "91-365")
        .otherwise("over_365")
    )
    out = j.groupBy(bucket.alias("bucket")).agg(
        F.countDistinct("uid").alias("users"),
        F.count(F.lit(1)).alias("verdicts"),
        F.sum("SDefCount").cast("bigint").alias("successful"),
        F.sum("FDefCount").cast("bigint").alias("failed"),
    )
    return _rate(out).select("bucket", "users", "verdicts", "successful", "failed", "success_rate")


def deflection_by_language_match(spark: SparkSession, folder: str) -> DataFrame:
    """Whether articles in the reader's own language deflect more tickets."""
    per = _per_key_totals(load_verdicts(spark, folder), "uid", "eid")
    langs = tables.faq_articles(spark, folder).select("eid", F.col("lang").alias("article_lang"))
    locale = _profiles(spark, folder).select(
        "uid", F.lower(F.split(F.col("locale"), "-").getItem(0)).alias("user_lang")
    )
    j = per.join(langs, "eid", "left").join(locale, "uid", "left")
    match = (
        F.when(F.col("article_lang").isNull() | F.col("user_lang").isNull(), "unknown")
        .when(F.col("article_lang") == F.col("user_lang"), "same")
        .otherwise("different")
    )
    out = j.groupBy(match.alias("lang_match")).agg(
        F.sum("verdicts").cast("bigint").alias("verdicts"),
        F.sum("successful").cast("bigint").alias("successful"),
        F.sum("failed").cast("bigint").alias("failed"),
    )
    return _rate(out).select("lang_match", "verdicts", "successful", "failed", "success_rate")


def retired_faq_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Reads reaching withdrawn articles, and how many of those failed."""
    retired = tables.faq_articles(spark, folder).where(F.col("retired_at").isNotNull()).select(
        "eid", "retired_at"
    )
    reads = cleaning.clean_lines(tables.faq_events(spark, folder)).where(F.col("type") == READ)
    reads_after = (
        salted_join(reads.select("eid", "eventTime"), retired, "eid", how="inner")
        .where(F.col("eventTime") >= F.col("retired_at"))
        .groupBy("eid")
        .agg(F.count(F.lit(1)).alias("reads_after"))
    )
    failed_after = (
        load_verdicts(spark, folder)
        .where(F.col("FDefCount") == 1)
        .join(retired, "eid")
        .where(F.col("eventTime") >= F.col("retired_at"))
        .groupBy("eid")
        .agg(F.count(F.lit(1)).alias("failed_after"))
    )
    return (
        retired.join(reads_after, "eid")
        .join(failed_after, "eid", "left")
        .select("eid", "retired_at", "reads_after",
                F.coalesce("failed_after", F.lit(0)).cast("bigint").alias("failed_after"))
    )


def ticket_volume_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per hour and queue, and how many followed a failed read."""
    clean = load_clean_events(spark, folder)
    tickets = cleaning.unique_events(clean.where(F.col("type") == TICKET))
    failed = scoring.deflection_verdicts(clean).where(F.col("FDefCount") == 1).select(
        F.col("uid").alias("_uid"), "currentEventTime", "currentEid", F.lit(1).alias("_after_failed"),
    )
    same = (
        (F.col("uid") == F.col("_uid")) & (F.col("eventTime") == F.col("currentEventTime"))
        & F.col("eid").eqNullSafe(F.col("currentEid"))
    )
    queues = tables.issue_types(spark, folder).select("eid", "queue")
    t = salted_join(tickets.join(failed, same, "left"), queues, "eid")
    return t.groupBy(F.window("eventTime", "1 hour").alias("hour"), "queue").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.countDistinct("uid").alias("users"),
        F.count("_after_failed").alias("after_failed_read"),
    )


def timeout_followup_tickets(spark: SparkSession, folder: str, within_seconds: int = 86400) -> DataFrame:
    """Per FAQ, how often a success by silence is followed by a ticket within a day.

    A read scored by silence has nothing within the idle timeout after it, so
    the first ticket more than ``idle_seconds`` later is simply the next
    ticket in the visitor's sequence.  It is found by carrying ticket times
    backwards over the same (visitor, slice) partitioning that pairs each
    read with its next event, so the events are shuffled once.
    """
    clean = load_clean_events(spark, folder).select("uid", "eventTime", "eid", "type")
    paired = with_neighbours(clean, slice_seconds=DEFAULT.slice_seconds, keep_slice=True)
    ticket = F.when(F.col("type") == TICKET, F.struct("eventTime", "type", "eid"))
    tagged = carry_marker(paired, ticket, "_next_ticket", forward=False, slice_seconds=DEFAULT.slice_seconds)
    silent = (F.col("type") == READ) & (
        F.col("next").isNull() | (scoring.next_gap() > DEFAULT.idle_seconds)
    )
    followed = F.col("_next_ticket").isNotNull() & (
        gap_seconds(F.col("eventTime"), F.col("_next_ticket.eventTime")) <= within_seconds
    )
    out = tagged.drop("_slice").where(silent).groupBy("eid").agg(
        F.count(F.lit(1)).alias("timeouts"),
        F.count(F.when(followed, 1)).alias("followed"),
    )
    return out.withColumn("followed_share", F.col("followed") / F.col("timeouts"))


# --- event-sequence reports -----------------------------------------------


def read_ticket_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every read directly followed by a ticket, with the gap in seconds and minutes."""
    return scoring.read_ticket_gaps(load_clean_events(spark, folder))


def user_event_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each read or ticket with the same visitor's previous one."""
    return scoring.user_event_pairs(load_clean_events(spark, folder))


def user_last_action(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's last read or ticket."""
    return scoring.user_last_action(load_clean_events(spark, folder))


def pending_reads(spark: SparkSession, folder: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Reads still waiting for a verdict at a time, by default that of the latest event."""
    return scoring.pending_reads(load_clean_events(spark, folder), None if cutoff is None else F.lit(cutoff))


def gap_minute_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of whole minutes from a read to the ticket that follows it."""
    g = scoring.read_ticket_gaps(load_clean_events(spark, folder))
    bucket = F.when(F.col("gap_minutes") <= 60, F.col("gap_minutes")).otherwise(F.lit(61)).cast("bigint")
    return g.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("pairs"))


def deflection_threshold_sweep(spark: SparkSession, folder: str, thresholds=range(1, 10)) -> DataFrame:
    """Failed and successful counts for failure thresholds of 1 to 9 minutes.

    One pass: each scored read is classified once and every threshold is a
    conditional count in the same aggregate; the row per threshold comes from
    unpivoting that single result row.
    """
    paired = scoring.next_in_time(load_clean_events(spark, folder))
    gap = scoring.next_gap()
    idle = F.col("next").isNull() | (gap > DEFAULT.idle_seconds)
    ticketed = ~idle & (F.col("next.type") == TICKET)
    scored = paired.where((F.col("type") == READ) & (idle | ticketed)).select(
        F.when(ticketed, F.floor(gap / 60)).alias("gap_minutes")
    )
    ts = list(thresholds)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count(F.when(F.col("gap_minutes") <= t, 1)).alias(f"_f{t}") for t in ts
    ]
    stacked = ", ".join(f"{t}, _f{t}" for t in ts)
    return (
        scored.agg(*aggs)
        .select("_n", F.expr(f"stack({len(ts)}, {stacked}) as (threshold_minutes, failed)"))
        .select(
            F.col("threshold_minutes").cast("int"),
            F.col("failed").cast("bigint"),
            (F.col("_n") - F.col("failed")).cast("bigint").alias("successful"),
        )
    )


def tickets_without_read(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and issue type: tickets, and those with no read in the ten minutes before."""
    u = load_clean_events(spark, folder)
    d = with_neighbours(u, nxt=None, prev="prev", slice_seconds=DEFAULT.slice_seconds, distinct=True)
    tickets = d.where(F.col("type") == TICKET)
    without = (
        F.col("prev").isNull()
        | (F.col("prev.type") == TICKET)
        | (gap_seconds(F.col("prev.eventTime"), F.col("eventTime")) > DEFAULT.idle_seconds)
    )
    return tickets.groupBy(utc_day("eventTime").alias("day"), F.col("eid").alias("issue_eid")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count(F.when(without, 1)).alias("without_read")
    )


def faq_next_read_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one FAQ read directly followed by another within the idle timeout."""
    p = scoring.next_in_time(load_clean_events(spark, folder), distinct=True)
    step = (
        (F.col("type") == READ)
        & (F.col("next.type") == READ)
        & (scoring.next_gap() <= DEFAULT.idle_seconds)
    )
    return p.where(step).groupBy(F.col("eid").alias("from_eid"), F.col("next.eid").alias("to_eid")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def faq_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    """Average seconds readers stay on an FAQ before their next read or ticket."""
    p = scoring.next_in_time(load_clean_events(spark, folder), distinct=True).where(
        (F.col("type") == READ) & F.col("next").isNotNull() & (scoring.next_gap() <= DEFAULT.idle_seconds)
    )
    return p.groupBy("eid").agg(
        F.count(F.lit(1)).alias("dwell_reads"), F.avg(scoring.next_gap().cast("double")).alias("avg_dwell_seconds")
    )


def ticket_read_paths(spark: SparkSession, folder: str) -> DataFrame:
    """For each ticket after FAQ reading, the unbroken run of reads before it.

    A read opens a run unless the event before it is a read at most
    ``idle_seconds`` earlier.  Every event carries the latest run opening at
    or before it; a qualifying ticket's run is then the group of reads with
    that opening, counted by one aggregate instead of walking back per ticket.
    """
    idle = DEFAULT.idle_seconds
    u = load_clean_events(spark, folder)
    d = with_neighbours(u, nxt=None, prev="prev", slice_seconds=DEFAULT.slice_seconds, keep_slice=True,
                        distinct=True)
    prev_gap = gap_seconds(F.col("prev.eventTime"), F.col("eventTime"))
    opens = (F.col("type") == READ) & (
        F.col("prev").isNull() | (F.col("prev.type") == TICKET) | (prev_gap > idle)
    )
    qualifies = (F.col("type") == TICKET) & (F.col("prev.type") == READ) & (prev_gap <= idle)
    marker = F.when(opens, F.struct("eventTime", "type", "eid"))
    tagged = carry_marker(
        d.withColumn("_qualifies", qualifies), marker, "run", slice_seconds=DEFAULT.slice_seconds
    ).select("uid", "eventTime", "eid", "type", "run", "_qualifies", F.col("prev.eid").alias("_prev_eid"))
    # Run sizes and qualifying tickets both read the tagged rows; store them
    # once in the shared checkpoint folder rather than re-running the two
    # sliced passes for each branch.
    work_root(spark)
    tagged = tagged.checkpoint(eager=True)
    run_sizes = tagged.where(F.col("type") == READ).groupBy("uid", "run").agg(
        F.count(F.lit(1)).alias("reads_in_run")
    )
    tickets = tagged.where(F.col("_qualifies"))
    return tickets.join(run_sizes, ["uid", "run"]).select(
        "uid",
        F.col("eid").alias("ticket_eid"),
        F.col("eventTime").alias("ticket_time"),
        "reads_in_run",
        F.col("run.eid").alias("first_read_eid"),
        F.col("run.eventTime").alias("run_start"),
        F.col("_prev_eid").alias("last_read_eid"),
    )


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: reads, tickets, distinct FAQs, first and last event."""
    c = load_clean_events(spark, folder)
    return c.groupBy("uid").agg(
        F.count(F.when(F.col("type") == READ, 1)).alias("reads"),
        F.count(F.when(F.col("type") == TICKET, 1)).alias("tickets"),
        F.countDistinct(F.when(F.col("type") == READ, F.col("eid"))).alias("distinct_faqs"),
        F.min("eventTime").alias("first_event"),
        F.max("eventTime").alias("last_event"),
    )


def top_active_users(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The visitors with the most clean reads and tickets, and their share of all."""
    lines = cleaning.clean_lines(tables.faq_events(spark, folder))
    per = lines.groupBy("uid").agg(F.count(F.lit(1)).alias("events"))
    total = per.agg(F.sum("events")).scalar()
    ranked = per.orderBy(F.col("events").desc(), F.col("uid").asc()).limit(top)
    w = Window.orderBy(F.col("events").desc(), F.col("uid").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "uid", "events", (F.col("events") / total).alias("share")
    )


def visitor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """(uid, eid, type, eventTime) of every type of activity with a visitor and a valid time, one per file line."""
    raw = tables.faq_events(spark, folder).where(F.col("uid").isNotNull() & F.col("type").isNotNull())
    timed = raw.select("src_file", "line_no", "uid", "eid", "type", strict_event_time("ts").alias("eventTime"))
    return cleaning.distinct_lines(timed).select("uid", "eid", "type", "eventTime").where(F.col("eventTime").isNotNull())


def user_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Each visitor's activity of every type split at silences over 30 minutes."""
    counts = {"events": F.lit(True), "reads": F.col("type") == READ, "tickets": F.col("type") == TICKET, "searches": F.col("type") == "s"}
    parts = sessions(
        visitor_activity(spark, folder), gap, slice_seconds=DEFAULT.slice_seconds,
        totals=[F.count_if(kind).alias(name) for name, kind in counts.items()],
    )
    return parts.groupBy("uid", "session_start").agg(
        F.max("part_end").alias("session_end"), *(F.sum(name).alias(name) for name in counts)
    )


def related_faqs(spark: SparkSession, folder: str, top: int = 10, gap: int = 1800) -> DataFrame:
    """For each article, the others most often read in the same visit, by the share of visits they have in common.

    A visit counts each article once before articles are paired, so it gives
    at most one pair for any two of the catalog, however long it is: the
    endless visit of a shared id weighs no more than the catalog squared.
    """
    catalog = tables.faq_articles(spark, folder).select("eid", "retired_at")
    read = F.when(F.col("type") == READ, F.col("eid"))
    activity = visitor_activity(spark, folder).select("uid", "eventTime", read.alias("read"))
    parts = sessions(activity, gap, slice_seconds=DEFAULT.slice_seconds, totals=[F.collect_set("read").alias("read")])
    reads = parts.select("uid", "session_start", F.explode("read").alias("eid")).distinct()
    seen = stored(reads.join(catalog.select("eid"), "eid"))
    visits = seen.groupBy("eid").agg(F.count("*").alias("visits"))
    other = seen.withColumnRenamed("eid", "related_eid")
    both = seen.join(other, ["uid", "session_start"]).where("eid < related_eid").groupBy("eid", "related_eid").agg(
        F.count("*").alias("visits_both")
    )
    both = stored(both)  # at most the catalog squared
    either = both.unionByName(both.select(F.col("related_eid").alias("eid"), F.col("eid").alias("related_eid"), "visits_both"))
    scored = (
        either.join(visits, "eid")
        .join(visits.select(F.col("eid").alias("related_eid"), F.col("visits").alias("_other")), "related_eid")
        .join(catalog.where("retired_at is null").select(F.col("eid").alias("related_eid")), "related_eid")
        .withColumn("score", F.col("visits_both") / (F.col("visits") + F.col("_other") - F.col("visits_both")))
    )
    order = Window.partitionBy("eid").orderBy(F.desc("score"), "related_eid")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "eid", "rank", "related_eid", "visits_both", "score"
    )


def current_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per visitor (see ``write_current_profiles`` for the table)."""
    return _profiles(spark, folder)


def failed_deflections(spark: SparkSession, folder: str) -> DataFrame:
    """Reads followed by a ticket within the failure threshold."""
    return load_verdicts(spark, folder).where(F.col("FDefCount") == 1)


def late_ticket_deflections(spark: SparkSession, folder: str) -> DataFrame:
    """Reads followed by a ticket only after the failure threshold (successes)."""
    return load_verdicts(spark, folder).where(scoring.outcome() == "late_ticket")


def timeout_deflections(spark: SparkSession, folder: str) -> DataFrame:
    """Reads followed by silence for the idle timeout (successes)."""
    return load_verdicts(spark, folder).where(scoring.is_timeout())


def missing_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket type and language, tickets of visitors who had no article on it in their language.

    ``translatable`` counts those that an article in another language
    addresses.  Tickets are counted per visitor, type and languages on offer
    before they meet the profiles, so a visitor with very many tickets
    crosses that join in a few rows.
    """
    offers = tables.faq_articles(spark, folder).where(F.col("related_issue").isNotNull()).groupBy(
        F.col("related_issue").alias("eid")
    ).agg(F.collect_set(F.struct("lang", "published_at", "retired_at")).alias("offers"))
    tickets = cleaning.unique_events(load_clean_events(spark, folder).where(F.col("type") == TICKET)).join(offers, "eid", "left")
    on_offer = F.filter("offers", lambda a: (a["published_at"] <= F.col("eventTime")) & (
        a["retired_at"].isNull() | (a["retired_at"] > F.col("eventTime"))
    ))
    langs = F.coalesce(F.array_sort(F.array_distinct(F.transform(on_offer, lambda a: a["lang"]))), F.array().cast("array<string>"))
    per_user = tickets.select("uid", "eid", langs.alias("langs")).groupBy("uid", "eid", "langs").agg(F.count(F.lit(1)).alias("n"))
    spoken = profiles.current_profiles(tables.site_users(spark, folder)).select("uid", F.lower(F.substring_index("locale", "-", 1)).alias("lang"))
    lacking = per_user.join(spoken, "uid").where(~F.coalesce(F.array_contains("langs", F.col("lang")), F.lit(False)))
    return lacking.groupBy(F.col("eid").alias("issue_eid"), "lang").agg(
        F.sum("n").alias("tickets"), F.countDistinct("uid").alias("users"),
        F.sum(F.when(F.size("langs") > 0, F.col("n")).otherwise(0)).alias("translatable"),
    )
