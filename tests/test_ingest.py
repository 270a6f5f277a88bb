"""Delivered CSV files are appended whole, once each, in arrival order."""

import datetime as dt
from collections import Counter

from helpwise.sources.ingest import chunk_rows, ingest_deliveries, numbered_lines, read_events_table

# Made up for the test: awkward but valid CSV content, a blank trailing line,
# an empty uid next to a missing one, padding and quoting.
FILE_A = (
    "ts,uid,eid,type\n"
    "2024-03-04 10:00:00,u_1,f1,f\n"
    '2024-03-04 10:01:00,"",f2, f\n'
    '2024-03-04T10:02:00Z,u_2,"needs, a comma",s\n'
    ',,,\n'
    ' 2024-03-04 10:03:00,u_3,"say ""hi""",i \n'
    "2024-03-04 10:04:00,,f3,f\n"
    "\n"
)
FILE_B = "ts,uid,eid,type\n2024-03-04 11:00:00,anonymous,i7,i\n"


def write(path, text):
    path.mkdir(parents=True)
    (path / "part-0.csv").write_text(text)
    return str(path)


def test_line_numbers_and_values_survive(spark, tmp_path):
    rows = numbered_lines(spark, write(tmp_path / "a", FILE_A)).collect()
    got = [(r.line_no, r.ts, r.uid, r.eid, r.type) for r in rows]
    assert got == [
        (2, "2024-03-04 10:00:00", "u_1", "f1", "f"),
        (3, "2024-03-04 10:01:00", "", "f2", " f"),
        (4, "2024-03-04T10:02:00Z", "u_2", "needs, a comma", "s"),
        (5, None, None, None, None),
        (6, " 2024-03-04 10:03:00", "u_3", 'say "hi"', "i "),
        (7, "2024-03-04 10:04:00", None, "f3", "f"),
    ]


def test_deliveries_append_once_in_order(spark, tmp_path):
    files = {"n1/a.csv": write(tmp_path / "a", FILE_A), "n2/b.csv": write(tmp_path / "b", FILE_B)}
    t0 = dt.datetime(2024, 3, 4, 12)
    deliveries = spark.createDataFrame(
        [(3, "n1/a.csv", t0 + dt.timedelta(hours=5)), (1, "n1/a.csv", t0), (2, "n2/b.csv", t0)],
        "delivery_id bigint, src_file string, arrived_at timestamp",
    )
    table = str(tmp_path / "events")
    assert ingest_deliveries(spark, deliveries, files.get, table, stop_after=1) == 1
    assert ingest_deliveries(spark, deliveries, files.get, table) == 2
    assert ingest_deliveries(spark, deliveries, files.get, table) == 0
    got = Counter((r.delivery_id, r.src_file, r.line_no) for r in read_events_table(spark, table).collect())
    a_lines = [2, 3, 4, 6, 7]
    want = Counter([(1, "n1/a.csv", n) for n in a_lines] + [(3, "n1/a.csv", n) for n in a_lines]
                   + [(2, "n2/b.csv", 2)])
    assert got == want


def test_line_numbers_across_many_splits(spark, tmp_path):
    lines = ["ts,uid,eid,type"] + [f"2024-03-04 10:00:00,u_{i},f{i % 13},f" for i in range(3000)]
    path = write(tmp_path / "big", "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = numbered_lines(spark, path)
        assert df.rdd.getNumPartitions() > 10
        got = {r.line_no: r.uid for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {i + 2: f"u_{i}" for i in range(3000)}


def test_backfill_in_one_commit_equals_one_by_one(spark, tmp_path):
    files = {"n1/a.csv": write(tmp_path / "a", FILE_A), "n2/b.csv": write(tmp_path / "b", FILE_B)}
    t0 = dt.datetime(2024, 3, 4, 12)
    deliveries = spark.createDataFrame(
        [(3, "n1/a.csv", t0 + dt.timedelta(hours=5)), (1, "n1/a.csv", t0), (2, "n2/b.csv", t0)],
        "delivery_id bigint, src_file string, arrived_at timestamp",
    )
    one, bulk = str(tmp_path / "one"), str(tmp_path / "bulk")
    assert ingest_deliveries(spark, deliveries, files.get, one) == 3
    assert ingest_deliveries(spark, deliveries, files.get, bulk, deliveries_per_commit=10) == 3
    assert ingest_deliveries(spark, deliveries, files.get, bulk, deliveries_per_commit=10) == 0
    a = Counter(tuple(r) for r in read_events_table(spark, one).collect())
    b = Counter(tuple(r) for r in read_events_table(spark, bulk).collect())
    assert a == b and sum(a.values()) == 11


def test_backfill_finds_files_with_special_characters_in_their_path(spark, tmp_path):
    folders = ["day=1%2Fa b+c", "nöde#2"]
    files = {name: write(tmp_path / name, FILE_B) for name in folders}
    rows = [(i, name, dt.datetime(2024, 3, 4, 12)) for i, name in enumerate(folders)]
    deliveries = spark.createDataFrame(rows, "delivery_id bigint, src_file string, arrived_at timestamp")
    table = str(tmp_path / "events")
    assert ingest_deliveries(spark, deliveries, files.get, table, deliveries_per_commit=2) == 2
    got = sorted((r.delivery_id, r.src_file, r.line_no) for r in read_events_table(spark, table).collect())
    assert got == [(i, name, 2) for i, name in enumerate(folders)]


def test_many_deliveries_are_files_of_their_own_in_arrival_order(spark, tmp_path):
    files = {f"n/{i}.csv": write(tmp_path / str(i), FILE_B) for i in range(12)}
    rows = [(100 - i, f"n/{i}.csv", dt.datetime(2024, 3, 4, 12, i)) for i in range(12)]
    deliveries = spark.createDataFrame(rows, "delivery_id bigint, src_file string, arrived_at timestamp")
    table = tmp_path / "events"
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("ingest of 12 files", "")
    assert ingest_deliveries(spark, deliveries, files.get, str(table)) == 12
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("ingest of 12 files")) < 12
    landed = sorted(table.glob("*.parquet"), key=lambda f: f.stat().st_mtime_ns)
    assert [spark.read.parquet(str(f)).first().delivery_id for f in landed] == [100 - i for i in range(12)]
    assert landed == sorted(landed)


def test_many_small_files_are_listed_by_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    number = max(40, 5 * cores)
    files = {f"n/{i}.csv": write(tmp_path / f"f{i}", FILE_B) for i in range(number)}
    deliveries = spark.createDataFrame(
        [(i, name, dt.datetime(2024, 3, 4, 12)) for i, name in enumerate(files)], "delivery_id bigint, src_file string, arrived_at timestamp"
    )
    table = str(tmp_path / "events")
    spark.sparkContext.setJobGroup("many_files", "many small files")
    try:
        assert ingest_deliveries(spark, deliveries, files.get, table) == number
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for job in seen.getJobIdsForGroup("many_files") for s in seen.getJobInfo(job).stageIds]
    assert 1 < max(stage.numTasks for stage in stages if stage) <= 4 * cores
    assert read_events_table(spark, table).count() == number


def test_delivered_files_are_read_once(spark, tmp_path):
    files = {f"n/{i}.csv": write(tmp_path / str(i), FILE_A) for i in range(3)}
    deliveries = spark.createDataFrame([(i, name) for i, name in enumerate(files)], "delivery_id bigint, src_file string").collect()
    rows = chunk_rows(spark, deliveries, files.get)
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan csv") == 1
    assert sorted((r.delivery_id, r.line_no) for r in rows.collect()) == [(i, n) for i in range(3) for n in (2, 3, 4, 6, 7)]


def test_lines_of_a_delivery_in_many_splits_keep_their_numbers(spark, tmp_path):
    lines = ["ts,uid,eid,type"] + [f"2024-03-04 10:00:00,u_{i},f{i % 13},f" for i in range(3000)]
    files = {"n/big.csv": write(tmp_path / "big", "\n".join(lines) + "\n")}
    deliveries = spark.createDataFrame([(1, "n/big.csv"), (2, "n/big.csv")], "delivery_id bigint, src_file string").collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.delivery_id, r.line_no, r.uid) for r in chunk_rows(spark, deliveries, files.get).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(d, i + 2, f"u_{i}") for d in (1, 2) for i in range(3000)]
