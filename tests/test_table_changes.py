"""Jobs that change stored tables: what they leave, and that a second run changes nothing."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from helpwise.operators import cleaning, scoring
from helpwise.plans import corrections, facts, maintenance, quality, risk, upkeep
from helpwise.plans.deflection import load_clean_events
from helpwise.sources import tables
from helpwise.streaming.pipeline import session_settings
from tests.compare import rows_of_spark


def test_corrected_tables_equal_scoring_everything(spark, sf0001, tmp_path):
    events = quality.delivered_events(spark, sf0001)
    late = events.where("eventTime <= watermark")
    on_time = events.where("watermark is null or eventTime > watermark")
    maintenance.build_verdict_table(on_time, f"{tmp_path}/verdicts")
    rows = corrections.rollup_by_day(spark.read.parquet(f"{tmp_path}/verdicts"))
    rows.write.partitionBy("day").parquet(f"{tmp_path}/rollup")
    assert corrections.late_verdict_corrections(spark, sf0001, str(tmp_path)).count() > 0
    verdicts = spark.read.parquet(f"{tmp_path}/verdicts")
    want = scoring.deflection_verdicts(events)
    assert rows_of_spark(verdicts.select(want.columns)) == rows_of_spark(want)
    want = corrections.rollup_by_day(want)
    assert rows_of_spark(spark.read.parquet(f"{tmp_path}/rollup").select(want.columns)) == rows_of_spark(want)
    files = sorted(verdicts.inputFiles())
    assert corrections.correct_tables(f"{tmp_path}/verdicts", f"{tmp_path}/rollup", events, late).count() == 0
    assert sorted(spark.read.parquet(f"{tmp_path}/verdicts").inputFiles()) == files


def test_one_late_ticket_changes_one_day(spark, tmp_path):
    """Activity made up for the test."""
    schema = "uid string, eventTime timestamp, eid string, type string"

    def at(day, clock):
        return dt.datetime.fromisoformat(f"2024-03-{day:02d} {clock}")

    known = [("a", at(4, "23:58:00"), "f1", "f"), ("a", at(6, "10:00:00"), "f2", "f"), ("b", at(4, "23:58:00"), None, "f")]
    ticket = [("a", at(5, "00:01:00"), "i1", "i")]
    maintenance.build_verdict_table(spark.createDataFrame(known, schema), f"{tmp_path}/v")
    corrections.rollup_by_day(spark.read.parquet(f"{tmp_path}/v")).write.partitionBy("day").parquet(f"{tmp_path}/r")
    late = spark.createDataFrame(ticket, schema)
    changes = corrections.correct_tables(f"{tmp_path}/v", f"{tmp_path}/r", spark.createDataFrame(known + ticket, schema), late).collect()
    assert sorted((r.change, r.uid, r.eid, r.currentEid, r.FDefCount) for r in changes) == [
        ("add", "a", "f1", "i1", 1), ("remove", "a", "f1", "f1", 0)
    ]
    assert spark.read.parquet(f"{tmp_path}/v").count() == 3
    assert spark.read.parquet(f"{tmp_path}/r").agg(F.sum("failed_deflections")).first()[0] == 1


def test_erasure_leaves_no_trace_and_runs_twice(spark, sf0001, tmp_path):
    lines = tables.faq_events(spark, sf0001)
    lines.withColumn("day", F.to_date(F.expr("try_to_timestamp(ts)"))).write.partitionBy("day").parquet(f"{tmp_path}/events")
    maintenance.build_verdict_table(cleaning.clean_events(lines), f"{tmp_path}/verdicts")
    before = spark.read.parquet(f"{tmp_path}/verdicts").collect()
    gone = {r.uid for r in upkeep.deleted_accounts(lines, tables.site_users(spark, sf0001)).collect()}
    assert gone
    upkeep.deleted_account_erasure(spark, sf0001, str(tmp_path))
    after = spark.read.parquet(f"{tmp_path}/verdicts").collect()
    assert sorted(map(repr, after)) == sorted(repr(r) for r in before if r.uid not in gone)
    files = spark.read.parquet(f"{tmp_path}/events").inputFiles()
    upkeep.deleted_account_erasure(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/events").inputFiles() == files


def test_a_day_may_become_empty(spark, tmp_path):
    rows = spark.createDataFrame([("a", dt.date(2024, 3, 4)), ("b", dt.date(2024, 3, 5)), ("a", None)], "uid string, day date")
    rows.write.partitionBy("day").parquet(f"{tmp_path}/t")
    assert upkeep.erase_accounts(spark.createDataFrame([("a",)], "uid string"), f"{tmp_path}/t") == 2
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/t").collect()] == [("b", dt.date(2024, 3, 5))]


def test_erasing_few_accounts_leaves_the_rows_where_they_are(spark):
    rows, accounts = spark.range(9).selectExpr("string(id) uid", "id"), spark.createDataFrame([("3",)], "uid string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for most, moved in ((1, False), (0, True)):
            left = rows.join(upkeep.sent_if_few(accounts, most), "uid", "left_anti")
            assert left.count() == 8
            assert ("hashpartitioning(uid" in left._jdf.queryExecution().executedPlan().toString()) == moved


def test_repaired_lines_are_added_once(spark, sf0001, tmp_path):
    lines = tables.faq_events(spark, sf0001)
    clean = quality.clean_file_lines(spark, sf0001)
    clean.withColumn("origin", F.lit("clean")).write.partitionBy("origin").parquet(f"{tmp_path}/typed_events")
    first = upkeep.event_line_repair(spark, sf0001, str(tmp_path)).count()
    assert upkeep.event_line_repair(spark, sf0001, str(tmp_path)).count() == first > 0
    assert spark.read.parquet(f"{tmp_path}/typed_events").count() == clean.count() + first
    rejected = cleaning.bad_event_rows(cleaning.distinct_lines(lines)).count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == rejected - first


def test_times_whose_meaning_is_clear(spark):
    texts = {
        " 2024-03-04 10:00:01\t": "2024-03-04 10:00:01", "2024-03-04 10:00:01.999": "2024-03-04 10:00:01", "2024-03-04T10:00:01Z": "2024-03-04 10:00:01",
        "04/03/2024 10:00:01": "2024-03-04 10:00:01", "1709546401999": "2024-03-04 10:00:01", "2024-02-30 10:00:01": None,
        "31/02/2024 10:00:01": None, "2024-03-04 10:00": None, "2024-03-04X10:00:01Z": None, "2024-03-04 10:00:01x999": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "ts string").select("ts", upkeep.lenient_event_time(F.col("ts")).cast("string").alias("t"))
    assert {r.ts: r.t for r in rows.collect()} == texts


def test_profile_as_it_was(spark):
    """Profiles made up for the test."""
    t = [dt.datetime(2024, 3, d) for d in range(1, 8)]
    profiles = spark.createDataFrame([("a", t[1], "free"), ("a", t[3], None), ("a", t[5], "pro")], "uid string, updated_at timestamp, plan string")
    rows = spark.createDataFrame([(u, x) for u in ("a", "b") for x in t], "uid string, eventTime timestamp")
    got = {(r.uid, r.eventTime): r.plan for r in facts.with_profile_at_the_time(rows, profiles, ["plan"]).collect()}
    assert [got["a", x] for x in t] == [None, "free", "free", None, None, "pro", "pro"]
    assert {got["b", x] for x in t} == {None}


def test_risk_scores_beat_the_usual_share(spark, data_dir, tmp_path):
    folder, day = os.path.join(data_dir, "sf0.01"), "eventTime >= '2024-03-08' and eventTime < '2024-03-09'"
    scores = {(r.uid, r.eventTime, r.eid): r.failure_probability for r in risk.ticket_risk_scores(spark, folder, path=str(tmp_path)).collect()}
    reads = risk.read_outcomes(load_clean_events(spark, folder))
    usual = reads.where("eventTime < '2024-03-08'").agg(F.avg("failed")).first()[0]
    outcome = {(r.uid, r.eventTime, r.eid): r.failed for r in reads.where(day).collect()}
    assert scores.keys() == outcome.keys() and all(0 < p < 1 for p in scores.values())

    def loss(chance):
        return -sum(math.log(chance(k) if failed else 1 - chance(k)) for k, failed in outcome.items()) / len(outcome)

    assert loss(scores.get) < loss(lambda k: usual)
    # the saved model scores reads of which it has not seen the rest
    some = next(iter(scores))
    alone = risk.read_moments(load_clean_events(spark, folder).where(F.col("uid") == some[0]).where(F.col("eventTime") <= some[1]))
    again = {(r.uid, r.eventTime, r.eid): r.failure_probability for r in risk.score_risk(alone, str(tmp_path)).collect()}
    assert again[some] == scores[some]


def test_moments_since_a_time_know_the_event_before(spark):
    """Activity made up for the test."""
    start = dt.datetime(2024, 3, 8)
    events = [(uid, start + dt.timedelta(minutes=m), eid, kind) for uid, m, eid, kind in (
        ("a", -9000, "f1", "f"), ("a", -5, "i1", "i"), ("a", 0, "f2", "f"), ("a", 0, "f2", "f"), ("a", 3, None, "f"),
        ("b", -9000, None, "f"), ("b", 7, "f1", "f"), ("c", 1, "f1", "f"), ("d", -1, "f1", "f"),
    )]
    clean = spark.createDataFrame(events, "uid string, eventTime timestamp, eid string, type string")
    since = F.lit(start).cast("timestamp")
    got = rows_of_spark(risk.read_moments_since(clean, since))
    assert len(got) == 4
    assert got == rows_of_spark(risk.read_moments(clean).where(F.col("eventTime") >= since))


def test_risk_without_failures(spark, tmp_path):
    schema = "uid string, eventTime timestamp, eid string, type string"
    reads = spark.createDataFrame([("a", dt.datetime(2024, 3, 4), None, "f")], schema)
    risk.learn_risk(reads, f"{tmp_path}/a")
    risk.learn_risk(reads.limit(0), f"{tmp_path}/b")
    for model in "ab":
        (row,) = risk.score_risk(risk.read_moments(reads), f"{tmp_path}/{model}").collect()
        assert 0 < row.failure_probability < 1
