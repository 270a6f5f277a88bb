"""A history taken over by the streaming scorer, and hours with far more tickets than usual."""

import datetime as dt

import pytest

from helpwise.operators import scoring
from helpwise.sources.ingest import EVENTS_SCHEMA
from helpwise.streaming import pipeline as P
from helpwise.streaming.activity import surges
from helpwise.streaming.handover import hand_over, split_history
from tests.compare import rows_of_spark

SCHEMA = "uid string, eventTime timestamp, eid string, type string"
NOON = dt.datetime(2024, 3, 4, 12)


def after(minutes):
    return NOON + dt.timedelta(minutes=minutes)


# Made up for the test: decided and open reads, a ticket that later reads may precede, ties, a copy, a null id.
HISTORY = [
    ("a", after(0), "f1", "f"), ("a", after(2), "i1", "i"), ("a", after(48), "f2", "f"),
    ("b", after(50), "f1", "f"), ("b", after(50), "f1", "f"), ("b", after(59), "i2", "i"),
    ("c", after(44), "f3", "f"), ("c", after(45), None, "f"), ("d", after(60), "i1", "i"),
]
LATER = [("a", after(57), "i3", "i"), ("d", after(58), "f1", "f"), ("b", after(56), "f4", "f"), ("c", after(70), "i1", "i")]


def test_split_history_scores_each_read_once(spark):
    history, later = spark.createDataFrame(HISTORY, SCHEMA), spark.createDataFrame(LATER, SCHEMA)
    verdicts, still_open = split_history(history, after(60), "5 minutes")
    want = scoring.deflection_verdicts(history.unionByName(later))
    got = verdicts.unionByName(scoring.deflection_verdicts(still_open.select(later.columns).unionByName(later)))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert {r.uid for r in verdicts.collect()} == {"a", "c"}


def test_stream_goes_on_from_a_history(spark, tmp_path):
    paths, history = P.ChainPaths(str(tmp_path / "chain")), spark.createDataFrame(HISTORY, SCHEMA)
    hand_over(spark, paths, history)
    hand_over(spark, paths, history)
    late = [("a", after(55), "f9", "f")]
    lines = [(1, "n", i + 2, str(t), uid, eid, typ) for i, (uid, t, eid, typ) in enumerate(LATER + late)]
    paths.append(spark.createDataFrame(lines, EVENTS_SCHEMA).coalesce(1), paths.events)
    P.score_step(spark, paths)
    P.close_input(spark, paths)
    P.score_step(spark, paths)
    want = scoring.deflection_verdicts(spark.createDataFrame(HISTORY + LATER, SCHEMA))
    assert rows_of_spark(P.read_verdicts(spark, paths)) == rows_of_spark(want)
    assert P.dropped_late(spark, paths) == 1


def test_a_history_comes_before_the_first_delivery(spark, tmp_path):
    paths = P.ChainPaths(str(tmp_path / "chain"))
    paths.append(spark.createDataFrame([(1, "n", 2, str(NOON), "a", "f1", "f")], EVENTS_SCHEMA), paths.events)
    with pytest.raises(ValueError):
        hand_over(spark, paths, spark.createDataFrame(HISTORY, SCHEMA))


def test_surges_need_a_day_of_tickets_and_three_times_the_usual(spark):
    def hour(eid, number, tickets):
        return eid, after(60 * number), tickets, after(60 * number)

    rows = [
        hour("i1", 0, 40), hour("i1", 23, 9), hour("i1", 24, 5), hour("i1", 25, 4),
        hour(None, 30, 6), hour(None, 31, 5), hour("i2", 23, 50), hour("i2", 40, 6), hour("i2", 50, 5),
    ]
    found = surges(spark.createDataFrame(rows, "issue_eid string, hour_start timestamp, tickets bigint, first_ticket timestamp"))
    assert {(r.issue_eid, r.hour_start, r.tickets, r.usual) for r in found.collect()} == {
        (None, after(60 * 30), 6, 0.0), (None, after(60 * 31), 5, 0.25), ("i2", after(60 * 50), 5, 6 / 24),
    }
