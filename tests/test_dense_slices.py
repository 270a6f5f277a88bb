from pyspark.sql import functions as F

from helpwise.operators import scoring
from helpwise.operators.sequence import SLICE, with_neighbours
from helpwise.params import ScoringParams
from helpwise.plans.deflection import load_clean_events
from tests.compare import rows_of_spark


def test_cutting_dense_hours_changes_no_row(spark, sf0001):
    clean = load_clean_events(spark, sf0001)
    for job in (scoring.user_event_pairs, scoring.read_ticket_gaps):
        assert rows_of_spark(job(clean, ScoringParams(slice_rows=3))) == rows_of_spark(job(clean))


def test_one_busy_hour_is_spread(spark):
    rows = spark.range(7200).select(F.lit("a").alias("uid"), F.timestamp_seconds(F.col("id") / 2).alias("eventTime"), F.col("id").cast("string").alias("eid"), F.lit("f").alias("type"))
    cut = with_neighbours(rows, most_rows=100, keep_slice=True)
    sizes = [r["count"] for r in cut.groupBy(SLICE).count().collect()]
    assert len(sizes) == 72 and max(sizes) == 100
    assert cut.where("next is null").count() == 1
