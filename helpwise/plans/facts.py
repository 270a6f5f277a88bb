"""The wide table that dashboards query: one row per verdict with all that describes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.functions.timeparse import gap_seconds, utc_day
from helpwise.operators import scoring
from helpwise.operators.sequence import carry_marker
from helpwise.params import DEFAULT
from helpwise.plans.deflection import load_verdicts
from helpwise.session import new_run_dir
from helpwise.sources import tables


def with_profile_at_the_time(rows: DataFrame, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (uid, eventTime, ...) with the profile columns that held at their time, null before the first version.

    Profile versions take their place among the visitor's rows, and each row
    gets the latest version before it.  A visitor with very many rows is
    spread over tasks by time; no row is joined by the visitor alone.
    """
    versions = profiles.select("uid", F.col("updated_at").cast("timestamp").alias("eventTime"), F.struct(*columns).alias("_profile"))
    both = rows.withColumn("_later", F.lit(1)).unionByName(versions.withColumn("_later", F.lit(0)), allowMissingColumns=True)
    marker = F.when(F.col("_later") == 0, F.struct("eventTime", "_later", "_profile"))
    tagged = carry_marker(both, marker, "_at", order=("eventTime", "_later"), slice_seconds=DEFAULT.slice_seconds)
    return tagged.where(F.col("_later") == 1).select(*rows.columns, *(F.col(f"_at._profile.{c}").alias(c) for c in columns))


def deflection_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per verdict with its article, the reader's profile at that time, and the ticket's type."""
    verdicts = with_profile_at_the_time(load_verdicts(spark, folder), tables.site_users(spark, folder), ["plan", "country"])
    ticketed = ~scoring.is_timeout()
    rows = verdicts.select(
        utc_day("eventTime").alias("day"), "uid", "eventTime", F.col("eid").alias("faq_eid"), "plan", "country",
        scoring.outcome().alias("outcome"), F.when(ticketed, F.col("currentEid")).alias("issue_eid"),
        F.when(ticketed, gap_seconds("eventTime", "currentEventTime")).alias("seconds_to_ticket"),
    )
    articles = tables.faq_articles(spark, folder).select(F.col("eid").alias("faq_eid"), "category", "lang")
    issues = tables.issue_types(spark, folder).select(F.col("eid").alias("issue_eid"), "queue", "severity")
    return rows.join(articles, "faq_eid", "left").join(issues, "issue_eid", "left").select(
        "day", "uid", "eventTime", "faq_eid", "category", "lang", "plan", "country", "outcome", "issue_eid", "queue",
        "severity", "seconds_to_ticket",
    )


def deflection_fact_table(spark: SparkSession, folder: str, path: str | None = None, table_format: str = "parquet") -> DataFrame:
    """Write the wide verdict table, partitioned by the day of the read, and return it."""
    path = path or new_run_dir(spark, "deflection_facts")
    facts = deflection_facts(spark, folder)
    facts.write.format(table_format).mode("overwrite").partitionBy("day").save(path)
    return spark.read.format(table_format).load(path).select(facts.columns)
