"""Copies of lines are looked for once, and sessions can be summed up slice by slice."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpwise.operators import cleaning
from helpwise.operators.sequence import sessions
from helpwise.plans.quality import event_quality_report
from helpwise.plans.sharing import shareable_event_log
from helpwise.plans.upkeep import repaired_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _before_first_shuffle(plan):
    """The part of a plan between the scan and the shuffle above it."""
    return plan.rpartition("Exchange")[2]


def _lines(spark, path, repeat=1):
    # made up for this test
    rows = [("2024-03-04 10:00:00", f"u{n % 7}", f"f{n % 3}", "f", "a/1.csv", n) for n in range(2, 25_000)] * repeat
    spark.createDataFrame(rows, "ts string, uid string, eid string, type string, src_file string, line_no int").write.parquet(path)
    return spark.read.parquet(path)


def test_copies_are_dropped_without_sorting_what_a_scan_reads(spark, tmp_path):
    lines = cleaning.distinct_lines(_lines(spark, str(tmp_path / "lines"), repeat=2))
    assert "Sort" not in _before_first_shuffle(_plan(lines))
    assert lines.count() == lines.select("line_no").distinct().count() == 24_998


def test_rejected_lines_alone_are_compared_for_copies(spark, tmp_path):
    below = _before_first_shuffle(_plan(repaired_lines(_lines(spark, str(tmp_path / "lines")))))
    assert "type_variant" in below


def test_quality_report_compares_classes_and_not_texts(spark, sf0001):
    plan = _plan(event_quality_report(spark, sf0001))
    assert any("line_no" in line and "status" in line for line in plan.splitlines() if "Aggregate" in line)


def test_lines_of_a_visitor_lie_together_in_the_shareable_log(spark, sf0001, tmp_path):
    shareable_event_log(spark, sf0001, "made up for this test", str(tmp_path / "log"))
    files = spark.read.parquet(str(tmp_path / "log")).select(F.input_file_name().alias("file"), "visitor").collect()
    by_file = {}
    for row in files:
        by_file.setdefault(row.file, []).append(row.visitor)
    assert by_file and all(visitors == sorted(visitors) for visitors in by_file.values())


def test_sums_of_session_parts_equal_those_of_tagged_rows(spark):
    draw = random.Random(5)
    start = dt.datetime(2024, 3, 4)
    rows = [(f"u{draw.randrange(6)}", start + dt.timedelta(seconds=draw.randrange(400_000))) for _ in range(1500)]
    events = spark.createDataFrame(rows, "uid string, eventTime timestamp")
    for width in (600, 3600, 50_000):
        tagged = sessions(events, 1800, slice_seconds=width).groupBy("uid", "session_start").agg(
            F.max("eventTime").alias("end"), F.count("*").alias("n")
        )
        parts = sessions(events, 1800, slice_seconds=width, totals=[F.count("*").alias("n")])
        summed = parts.groupBy("uid", "session_start").agg(F.max("part_end").alias("end"), F.sum("n").alias("n"))
        assert sorted(summed.collect()) == sorted(tagged.collect())
