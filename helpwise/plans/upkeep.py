"""Looking after the stored tables: repairing rejected lines, merging small files, erasing deleted accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.functions.timeparse import strict_event_time
from helpwise.operators import cleaning, scoring
from helpwise.plans.maintenance import build_verdict_table, replace_days
from helpwise.plans.quality import clean_file_lines
from helpwise.session import new_run_dir, stored
from helpwise.sources import tables

# --- rejected lines ---------------------------------------------------------

TYPED_COLUMNS = ["src_file", "line_no", "eventTime", "uid", "eid", "type"]


def lenient_event_time(ts: Column) -> Column:
    """The time of a text in any of the layouts whose meaning is clear, in whole seconds; else null.

    Besides the usual layout these are: the same with milliseconds, ISO with
    ``T`` and ``Z``, day first with slashes, and 13 digits of milliseconds
    since 1970.  White space around the text is ignored.
    """
    text = F.regexp_replace(ts, r"^\s+|\s+\z", "")
    clock = "([0-9]{2}:[0-9]{2}:[0-9]{2})"
    for pattern, plain in (
        (rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) {clock}[.][0-9]{{3}}\z", "$1 $2"),
        (rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})T{clock}Z\z", "$1 $2"),
        (rf"^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) {clock}\z", "$3-$2-$1 $4"),
    ):
        text = F.regexp_replace(text, pattern, plain)
    millis = F.when(text.rlike(r"^[0-9]{13}\z"), text.try_cast("long"))
    return F.coalesce(strict_event_time(text), F.timestamp_seconds(F.floor(millis / 1000)))


def repaired_lines(raw: DataFrame) -> DataFrame:
    """Rejected lines with a visitor, a recognisable type and a clear time, as typed events; one per file line."""
    bad = cleaning.distinct_lines(cleaning.bad_event_rows(raw))
    return bad.select(
        "src_file", "line_no", lenient_event_time(F.col("ts")).alias("eventTime"), "uid", "eid", cleaning.folded_type(F.col("type")).alias("type")
    ).where(F.col("uid").isNotNull() & F.col("type").isin(*cleaning.SCORED_TYPES) & F.col("eventTime").isNotNull())


def repair_into(raw: DataFrame, typed: str, quarantine: str, table_format: str = "parquet") -> None:
    """Add the repaired lines of ``raw`` to the typed events, and keep the others in quarantine with their reason.

    A line that the typed events already have is not added again, so a rerun,
    also after a stop, changes nothing.
    """
    spark, key = raw.sparkSession, ["src_file", "line_no"]
    repaired = stored(repaired_lines(raw))
    there = spark.read.format(table_format).load(typed).select(key)
    repaired.join(there, key, "left_anti").withColumn("origin", F.lit("repaired")).write.format(table_format).mode("append").partitionBy(
        "origin"
    ).save(typed)
    left = cleaning.distinct_lines(cleaning.bad_event_rows(raw)).join(repaired.select(key), key, "left_anti")
    left.write.format(table_format).mode("overwrite").save(quarantine)


def event_line_repair(spark: SparkSession, folder: str, path: str | None = None, table_format: str = "parquet") -> DataFrame:
    """Recover rejected reads and tickets whose meaning is clear, and add them to the typed events; returns these.

    ``path`` holds the tables ``typed_events``, partitioned by ``origin``, and
    ``quarantine``.  Without it, the typed events are first written from the
    clean lines.
    """
    if path is None:
        path = new_run_dir(spark, "line_repair")
        clean = clean_file_lines(spark, folder).withColumn("origin", F.lit("clean"))
        clean.write.format(table_format).partitionBy("origin").save(f"{path}/typed_events")
    repair_into(tables.faq_events(spark, folder), f"{path}/typed_events", f"{path}/quarantine", table_format)
    typed = spark.read.format(table_format).load(f"{path}/typed_events")
    return typed.where(F.col("origin") == "repaired").select(TYPED_COLUMNS)


# --- many small files -------------------------------------------------------


def current_path(spark: SparkSession, table: str) -> str:
    """Where the rows of a table are now: in its newest checked rewrite, or where they were first written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}.rewritten")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
    checked = sorted(n.removesuffix(".checked") for n in names if n.endswith(".checked"))
    return f"{table}.rewritten/{checked[-1]}" if checked else table


def contents(rows: DataFrame) -> tuple:
    """Count and two sums of hashes over all rows, whatever their order; null and empty text differ."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    sums = (F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2))
    return tuple(rows.agg(F.count("*"), *sums).first())


def compact_events(spark: SparkSession, table: str, table_format: str = "parquet", new_format: str | None = None) -> DataFrame:
    """Rewrite an events table, which has a small file for every delivery, into day partitions of few files.

    The rewrite goes to a folder of its own and is compared with the old rows;
    only then a small file beside it marks it as the table, which
    ``current_path`` looks for.  A stop at any point leaves the old table or
    the new one, whole.  Run it between two ingests: deliveries that arrive
    meanwhile stay in the old table.  Spark chooses the number of files of each
    day by their size, so a busy day is written by several tasks.
    """
    old = spark.read.format(table_format).load(current_path(spark, table)).drop("day")
    number = int(current_path(spark, table).rpartition(".rewritten/")[2]) + 1 if ".rewritten/" in current_path(spark, table) else 1
    target = f"{table}.rewritten/{number:06d}"
    day = F.to_date(strict_event_time("ts")).alias("day")
    rows = old.select(day, "*").hint("rebalance", "day")
    rows.write.format(new_format or table_format).mode("overwrite").partitionBy("day").save(target)
    new = spark.read.format(new_format or table_format).load(target)
    if contents(new.select(old.columns)) != contents(old):
        raise RuntimeError(f"the rows in {target} differ from those in {table}; the table stays as it was")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{target}.checked")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(mark)
    return new.select("day", *old.columns)


# --- deleted accounts -------------------------------------------------------

ACCOUNT = r"^u_[0-9a-f]{16}\z"


def deleted_accounts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids of accounts with activity but without a profile."""
    return events.where(F.col("uid").rlike(ACCOUNT)).select("uid").distinct().join(profiles.select("uid"), "uid", "left_anti")


def sent_if_few(accounts: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The same ids, sent to every task unless they are very many, so that a join leaves the rows of a table where they are."""
    return F.broadcast(accounts) if accounts.count() <= most else accounts


def erase_accounts(accounts: DataFrame, table: str, table_format: str = "parquet") -> int:
    """Remove all rows of these accounts from a table partitioned by ``day``; returns the number of days written anew.

    Days without such rows are not touched, so a second run writes nothing.
    """
    spark, accounts = accounts.sparkSession, sent_if_few(accounts)
    rows = spark.read.format(table_format).load(table)
    days = [r.day for r in rows.join(accounts, "uid", "left_semi").select("day").distinct().collect()]
    if days:
        touched = F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() & F.lit(None in days))
        left = rows.where(touched).join(accounts, "uid", "left_anti").select(rows.columns)
        replace_days(left, table, days, table_format)
    return len(days)


def deleted_account_erasure(spark: SparkSession, folder: str, path: str | None = None, table_format: str = "parquet") -> DataFrame:
    """Erase the activity of deleted accounts from the events and the verdict table; returns the events that are left.

    ``path`` holds the day-partitioned tables ``events`` and ``verdicts``.
    Without it, they are first written from the loaded lines.
    """
    if path is None:
        path, lines = new_run_dir(spark, "erasure"), tables.faq_events(spark, folder)
        by_day = lines.withColumn("day", F.to_date(strict_event_time("ts"))).hint("rebalance", "day")
        by_day.write.format(table_format).partitionBy("day").save(f"{path}/events")
        build_verdict_table(cleaning.clean_events(lines), f"{path}/verdicts", table_format)
    events = spark.read.format(table_format).load(f"{path}/events")
    accounts = stored(deleted_accounts(events, tables.site_users(spark, folder)))
    # verdicts first: after a stop, the events still tell which accounts are to go
    erase_accounts(accounts, f"{path}/verdicts", table_format)
    erase_accounts(accounts, f"{path}/events", table_format)
    return spark.read.format(table_format).load(f"{path}/events").select(tables.LOADED_EVENT_COLUMNS)
