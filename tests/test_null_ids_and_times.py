"""Missing ids, emptied days and stray characters, on events made up for the test."""

import datetime as dt

import pytest

from helpwise.functions.timeparse import strict_event_time
from helpwise.plans import absorption, maintenance, reports

T0 = dt.datetime(2024, 3, 4, 10)


@pytest.fixture
def folder(spark, tmp_path):
    """A missing FAQ id leads to a ticket with a missing issue id; f1 leads to the missing FAQ id."""
    rows = [("f1", "f", 0, "a"), (None, "f", 60, "a"), (None, "i", 120, "a"), (None, "f", 0, "b"), ("f2", "f", 0, "c")]
    lines = [
        ((T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), uid, eid, kind, "n/x.csv", k + 2)
        for k, (eid, kind, s, uid) in enumerate(rows)
    ]
    schema = "ts string, uid string, eid string, type string, src_file string, line_no int"
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/faq_events.parquet")
    issues = spark.createDataFrame([("i1", "x", "q", 1, True)], "eid string, name string, queue string, severity int, active boolean")
    issues.write.parquet(f"{tmp_path}/issue_types.parquet")
    return str(tmp_path)


def test_missing_faq_id_is_a_state(spark, folder):
    got = {r.eid: (r.reads, r.ticket_probability) for r in absorption.faq_ticket_absorption(spark, folder).collect()}
    assert got == {"f1": (1, 0.5), None: (2, 0.5), "f2": (1, 0.0)}


def test_ticket_without_issue_id_follows_a_failed_read(spark, folder):
    rows = reports.ticket_volume_by_queue(spark, folder).collect()
    assert [(r.queue, r.tickets, r.after_failed_read) for r in rows] == [(None, 1, 1)]


def test_time_takes_no_final_newline(spark):
    times = spark.createDataFrame([("2024-03-04 10:00:00",), ("2024-03-04 10:00:00\n",)], "ts string")
    assert [r[0] is None for r in times.select(strict_event_time("ts")).collect()] == [False, True]


def test_emptied_day_keeps_no_verdict(spark, folder, tmp_path):
    clean = maintenance.load_clean_events(spark, folder)
    table = f"{tmp_path}/verdicts"
    maintenance.build_verdict_table(clean, table)
    assert spark.read.parquet(table).count() == 3
    assert maintenance.restate_day(table, clean.where("false"), T0.date()).count() == 0
    assert spark.read.parquet(table).count() == 0
