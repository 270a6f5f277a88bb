"""Publish the activity log without what could identify a visitor."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.functions.terms import fold_term
from helpwise.functions.timeparse import strict_event_time
from helpwise.operators import cleaning
from helpwise.operators.skew import salted_join
from helpwise.params import READ, TICKET
from helpwise.plans.maintenance import write_table
from helpwise.plans.search import SEARCH
from helpwise.session import new_run_dir, stored
from helpwise.sources import tables

VIEW = "v"


def pseudonym(spark: SparkSession, value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits.

    The two keys that follow from the secret reach the tasks as rows of a
    subquery.  As literals they would stand in the plan, and so in event logs.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    rows = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    keys = spark.createDataFrame(rows, "inner_key binary, outer_key binary")
    inner = F.sha2(F.concat(keys.select("inner_key").scalar(), value.cast("binary")), 256)
    return F.sha2(F.concat(keys.select("outer_key").scalar(), F.unhex(inner)), 256)


def shareable_events(spark: SparkSession, raw: DataFrame, secret: str, least_searchers: int = 5) -> DataFrame:
    """(eventTime, visitor, type, item): one row per loaded line with a visitor and a valid time.

    Reads and tickets keep what they are about, page views their path without
    its query.  A search keeps its folded term only if at least
    ``least_searchers`` visitors searched for it.  All else has no item.
    """

    def lines(kind: Column) -> DataFrame:
        own = cleaning.distinct_lines(raw.where(F.col("uid").isNotNull() & kind))
        return own.select(strict_event_time("ts").alias("eventTime"), "uid", "type", "eid").where(F.col("eventTime").isNotNull())

    item = F.when(F.col("type").isin(READ, TICKET), F.col("eid")).when(F.col("type") == VIEW, F.substring_index("eid", "?", 1))
    others = lines(~F.col("type").eqNullSafe(SEARCH)).select("eventTime", "uid", "type", item.alias("item"))
    searches = stored(lines(F.col("type") == SEARCH).select("eventTime", "uid", "type", fold_term("eid").alias("term")))
    named = searches.where(F.col("term").isNotNull())
    terms = stored(named.groupBy("term").agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("uid").alias("_users")))
    common = terms.where(F.col("_users") >= least_searchers).select("term", F.col("term").alias("item"))
    kept = salted_join(named, common, "term", counts=terms.select("term", "_rows"))
    unnamed = searches.where(F.col("term").isNull()).withColumn("item", F.lit(None).cast("string"))
    columns = ["eventTime", "uid", "type", "item"]
    every = others.unionByName(kept.select(columns)).unionByName(unnamed.select(columns))
    return every.select("eventTime", pseudonym(spark, F.col("uid"), secret).alias("visitor"), "type", "item")


def shareable_event_log(spark: SparkSession, folder: str, secret: str | None = None, path: str | None = None,
                        table_format: str = "parquet") -> DataFrame:
    """Write the log for outside analysts and return it.

    With the same ``secret``, a visitor has the same pseudonym in every
    edition.  Without one, a new secret is drawn and forgotten, so that
    editions cannot be linked.
    """
    rows = shareable_events(spark, tables.faq_events(spark, folder), secret or secrets.token_hex(32))
    # equal pseudonyms, most of the table's size, take little room side by side
    rows = rows.sortWithinPartitions("visitor")
    return write_table(rows, path or new_run_dir(spark, "shareable_events"), table_format)
