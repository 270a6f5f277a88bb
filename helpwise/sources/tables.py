"""Parquet tables of the help centre, read by name from a folder.

Each reader selects only the columns the table defines, so Catalyst prunes the
scan and pushes later filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpwise.session import pin_utc

LOADED_EVENT_COLUMNS = ["ts", "uid", "eid", "type", "src_file", "line_no"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def faq_events(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded activity lines: ts, uid, eid, type as text, plus file and line."""
    return read_table(spark, folder, "faq_events").select(*LOADED_EVENT_COLUMNS)


def event_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_files").select(
        "delivery_id", "src_file", "node", "slice_start", "slice_end", "arrived_at", "declared_rows"
    )


def site_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_users").select(
        "uid", "signup_at", "plan", "country", "locale", "updated_at"
    )


def faq_articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "faq_articles")


def issue_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "issue_types").select("eid", "name", "queue", "severity", "active")
