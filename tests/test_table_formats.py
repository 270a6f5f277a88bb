"""All tables can be kept in another format than Parquet; the events are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpwise.plans import maintenance
from helpwise.sources.ingest import ingest_deliveries, read_events_table
from helpwise.streaming import activity
from helpwise.streaming.pipeline import ChainPaths, read_feed, read_rollup, read_verdicts, run_chain

LINES = """ts,uid,eid,type
2024-03-04 10:00:00,a,f1,f
2024-03-04 10:02:00,a,i1,i
2024-03-04 23:59:00,b,f2,f
"""


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_chain_and_batch_tables(spark, tmp_path, kind):
    (tmp_path / "x.csv").write_text(LINES)
    deliveries = spark.createDataFrame(
        [(1, "x.csv", dt.datetime(2024, 3, 5))], "delivery_id bigint, src_file string, arrived_at timestamp"
    )
    paths = ChainPaths(f"{tmp_path}/chain", kind)

    def ingest():
        return ingest_deliveries(spark, deliveries, lambda f: f"{tmp_path}/{f}", paths.events, table_format=kind)

    totals = run_chain(spark, paths, ingest)
    assert ingest() == 0
    want = {("f1", 0, 1), ("f2", 1, 0)}
    assert {(r.eid, r.successful_deflections, r.failed_deflections) for r in totals.collect()} == want
    assert read_verdicts(spark, paths).count() == read_feed(spark, paths).count() == 2
    assert activity.sessions_step(spark, paths) == 0
    assert activity.read_output(spark, paths, "sessions").count() == 2

    events = read_events_table(spark, paths.events, kind)
    events.drop("delivery_id").write.parquet(f"{tmp_path}/faq_events.parquet")
    table = f"{tmp_path}/verdicts"
    day = dt.date(2024, 3, 4)
    maintenance.build_verdict_table(maintenance.load_clean_events(spark, str(tmp_path)), table, kind)
    again = maintenance.verdict_restatement(spark, str(tmp_path), day, table, kind)
    assert {(r.eid, r.SDefCount, r.FDefCount) for r in again.collect()} == want
    for path in (paths.events, paths.verdicts, paths.rollup, f"{paths.root}/sessions", table):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        assert files.where(F.col("path").endswith(f".{kind}")).count() > 0
        assert files.where(~F.col("path").endswith(f".{kind}") & ~F.col("path").contains("/_")).count() == 0
