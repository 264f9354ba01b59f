"""Deliveries that arrive out of order, and strict integers."""

from pyspark.sql import functions as F

from encore.functions.ints import parse_bigint
from encore.plans.loading import Refresh
from encore.sources import lines as L


def test_late_old_file_keeps_newer_value_and_all_rejects(spark, tmp_path):
    base = spark.createDataFrame([(1, 2, 3)], "user_id long, artist_id long, play_count long")
    schema = "file_name string, line_no long, line string"
    newer = spark.createDataFrame([("plays-2.txt", 1, "1 2 9"), ("plays-2.txt", 2, "bad")], schema)
    older = spark.createDataFrame([("plays-1.txt", 1, "1 2 7"), ("plays-1.txt", 2, "worse")], schema)
    job = Refresh(spark, base, str(tmp_path), L.parse_play_lines, ["user_id", "artist_id"], ["play_count"])
    job.apply(newer)
    assert [tuple(r) for r in job.apply(newer.union(older)).collect()] == [(1, 2, 9)]
    assert {r.line for r in job.quarantine.read().collect()} == {"bad", "worse"}


def test_integer_with_line_end_is_refused(spark):
    df = spark.createDataFrame([("5",), ("5\r",), ("5\n",)], "t string")
    assert [r[0] for r in df.select(parse_bigint(F.col("t"))).collect()] == [5, None, None]
