"""Scoring rules on small hand-built scenarios, including odd rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from helpwise.operators import cleaning, scoring
from helpwise.operators.sequence import sessions, with_neighbours
from helpwise.params import ScoringParams

DAY = "2021-03-11 "


def raw(spark, rows):
    """(time, uid, eid, type) rows as loaded text lines with file and line."""
    data = [(None if t is None else (t if " " in t or t == "" else DAY + t), u, e, y, "f.csv", i + 2)
            for i, (t, u, e, y) in enumerate(rows)]
    return spark.createDataFrame(data, "ts string, uid string, eid string, type string, src_file string, line_no int")


def verdict_set(df):
    return Counter(
        (r.FDefCount, r.SDefCount, r.currentEid, r.currentEventTime.strftime("%H:%M:%S"), r.eid,
         r.eventTime.strftime("%H:%M:%S"), r.uid)
        for r in df.collect()
    )


# A three-file scenario: 20 events of 6 visitors, with its known verdicts.
GOLDEN = [
    ("10:00:00", "u1", "f1", "f"), ("10:01:00", "u1", "f2", "f"), ("10:02:00", "u1", "f3", "f"),
    ("10:00:00", "u2", "f1", "f"), ("10:01:00", "u2", "f2", "f"), ("10:02:00", "u2", "f3", "f"),
    ("10:00:00", "u3", "f1", "f"), ("10:01:00", "u3", "f2", "f"), ("10:02:00", "u3", "f3", "f"),
    ("10:02:00", "u6", "x1", "x"),
    ("10:06:00", "u1", "i1", "i"), ("10:08:00", "u2", "i1", "i"), ("10:06:00", "u4", "f1", "f"),
    ("10:07:00", "u4", "f2", "f"), ("10:09:00", "u4", "i1", "i"), ("10:07:00", "u5", "f2", "f"),
    ("10:08:00", "u5", "f3", "f"), ("10:07:00", "u6", "f1", "f"),
    ("10:14:00", "u5", "i1", "i"), ("10:13:00", "u1", "x1", "y"),
]

GOLDEN_VERDICTS = {
    (1, 0, "i1", "10:09:00", "f2", "10:07:00", "u4"),
    (1, 0, "i1", "10:06:00", "f3", "10:02:00", "u1"),
    (0, 1, "i1", "10:08:00", "f3", "10:02:00", "u2"),
    (0, 1, "f3", "10:02:00", "f3", "10:02:00", "u3"),
    (0, 1, "i1", "10:14:00", "f3", "10:08:00", "u5"),
    (0, 1, "f1", "10:07:00", "f1", "10:07:00", "u6"),
}


# Edge cases: exact 5:00, 5:59 (truncated to 5), 6:00, a second ticket, a
# ticket with no read, an ignored type in between, rows out of order, a read
# and a ticket in the same second, repeated rows, and rows that cannot be scored.
EDGE = [
    ("10:00:00", "a", "f1", "f"), ("10:05:00", "a", "i1", "i"),
    ("10:00:00", "b", "f1", "f"), ("10:05:59", "b", "i1", "i"),
    ("10:00:00", "c", "f1", "f"), ("10:06:00", "c", "i1", "i"),
    ("10:00:00", "d", "f1", "f"), ("10:01:00", "d", "i1", "i"), ("10:02:00", "d", "i2", "i"),
    ("10:00:00", "e", "i1", "i"),
    ("10:00:00", "g", "f1", "f"), ("10:01:00", "g", "x1", "x"), ("10:02:00", "g", "i1", "i"),
    ("10:03:00", "h", "i1", "i"), ("10:01:00", "h", "f1", "f"),
    ("10:04:00", "s", "i1", "i"), ("10:04:00", "s", "f1", "f"),
    ("10:00:00", "r", "f1", "f"), ("10:00:00", "r", "f1", "f"), ("10:02:00", "r", "i1", "i"),
    ("10:02:00", "r", "i1", "i"),
    ("10:00:00", "t", "f1", "f"), ("10:10:00", "t", "i1", "i"), ("10:20:01", "t", "f2", "f"),
    ("2021-03-11T10:00:00Z", "z", "f1", "f"), ("2021-02-30 10:00:00", "z", "f1", "f"),
    ("10:00:00", None, "f1", "f"), ("10:00:00", "z", "f1", "F"), ("10:00:00", "z", "f1", " f"),
    (None, None, None, None), ("10:00:00", "", "f9", "f"),
]


def test_edge_verdicts(spark):
    clean = cleaning.clean_events(raw(spark, EDGE))
    got = verdict_set(scoring.deflection_verdicts(clean))
    assert got == Counter({
        (1, 0, "i1", "10:05:00", "f1", "10:00:00", "a"),
        (1, 0, "i1", "10:05:59", "f1", "10:00:00", "b"),
        (0, 1, "i1", "10:06:00", "f1", "10:00:00", "c"),
        (1, 0, "i1", "10:01:00", "f1", "10:00:00", "d"),
        (1, 0, "i1", "10:02:00", "f1", "10:00:00", "g"),
        (1, 0, "i1", "10:03:00", "f1", "10:01:00", "h"),
        (1, 0, "i1", "10:04:00", "f1", "10:04:00", "s"),
        (1, 0, "i1", "10:02:00", "f1", "10:00:00", "r"),
        (0, 1, "i1", "10:10:00", "f1", "10:00:00", "t"),
        (0, 1, "f2", "10:20:01", "f2", "10:20:01", "t"),
        (0, 1, "f9", "10:00:00", "f9", "10:00:00", ""),
    })


def test_quarantine_reasons(spark):
    bad = Counter(r.reason for r in cleaning.bad_event_rows(raw(spark, EDGE)).collect())
    assert bad == Counter({"bad_ts": 2, "null_uid": 1, "type_variant": 2, "blank": 1})


def test_slicing_never_changes_results(spark):
    clean = cleaning.clean_events(raw(spark, GOLDEN + EDGE))
    base = verdict_set(scoring.deflection_verdicts(clean, ScoringParams(slice_seconds=10**9)))
    for width in (1, 60, 150, 3600):
        assert verdict_set(scoring.deflection_verdicts(clean, ScoringParams(slice_seconds=width))) == base


def test_neighbours_match_a_plain_window(spark):
    clean = cleaning.clean_events(raw(spark, GOLDEN + EDGE))
    got = with_neighbours(clean, slice_seconds=60, nxt="next", prev="prev")
    rows = sorted(clean.collect(), key=lambda r: (r.uid, r.eventTime, r.type, r.eid or ""))
    want = Counter()
    for i, r in enumerate(rows):
        nx = rows[i + 1] if i + 1 < len(rows) and rows[i + 1].uid == r.uid else None
        pv = rows[i - 1] if i > 0 and rows[i - 1].uid == r.uid else None
        want[(r.uid, r.eventTime, r.eid, r.type, nx and (nx.eventTime, nx.eid, nx.type),
              pv and (pv.eventTime, pv.eid, pv.type))] += 1
    have = Counter((r.uid, r.eventTime, r.eid, r.type, r.next and tuple(r.next), r.prev and tuple(r.prev))
                   for r in got.collect())
    assert have == want


def test_sessions_split_on_silence_across_slices(spark):
    base = dt.datetime(2021, 3, 11, 10)
    times = [0, 100, 1900, 3700, 3700, 7000, 8801, 12000]
    rows = [("hot", base + dt.timedelta(seconds=s)) for s in times] + [("cold", base)]
    df = spark.createDataFrame(rows, "uid string, eventTime timestamp")
    got = Counter((r.uid, r.eventTime, r.session_start) for r in sessions(df, 1800, slice_seconds=600).collect())
    starts = {0: 0, 100: 0, 1900: 0, 3700: 0, 7000: 7000, 8801: 8801, 12000: 12000}
    want = Counter(("hot", base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=starts[s])) for s in times)
    want[("cold", base, base)] += 1
    assert got == want


def test_hot_visitor_is_spread_over_tasks(spark):
    # One visitor owns most rows; the plan must still partition by (visitor, slice).
    base = dt.datetime(2021, 3, 11)
    rows = [("anonymous", base + dt.timedelta(seconds=37 * i), f"f{i % 7}", "f" if i % 5 else "i") for i in range(3000)]
    rows += [(f"u{i}", base + dt.timedelta(seconds=i), "f1", "f") for i in range(50)]
    df = spark.createDataFrame(rows, "uid string, eventTime timestamp, eid string, type string")
    v = scoring.deflection_verdicts(df, ScoringParams(slice_seconds=3600))
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(uid" in plan and "_slice" in plan
    by_slice = df.groupBy(F.floor(F.unix_seconds("eventTime") / 3600)).count().collect()
    assert len(by_slice) > 20
    single = scoring.deflection_verdicts(df, ScoringParams(slice_seconds=10**9))
    assert verdict_set(v) == verdict_set(single)


def test_salted_join_equals_plain_join(spark):
    from helpwise.operators.skew import salted_join

    # One key owns most rows; made up for the test.
    big = spark.createDataFrame(
        [("hot", i) for i in range(2000)] + [(f"k{i}", i) for i in range(300)] + [(None, 1), ("nobody", 2)],
        "uid string, v int",
    )
    small = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k2", "B"), ("other", "Z")], "uid string, p string")
    got = Counter(tuple(r) for r in salted_join(big, small, "uid", share=0.01, fanout=8).select("uid", "v", "p").collect())
    want = Counter(tuple(r) for r in big.join(small, "uid", "left").select("uid", "v", "p").collect())
    assert got == want
