"""Report lines: the listener profile and the sweep line formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.plans import reports
from tests.fixtures import write_folder


def rows_with_total(user, n_rows, total):
    """n_rows play rows of one user whose counts add up to total."""
    base = total // n_rows
    counts = [base] * n_rows
    counts[0] += total - base * n_rows
    return [(user, 1000 + i, c) for i, c in enumerate(counts)]


def test_top_listener_lines(spark, tmp_path):
    # Totals and row counts of three heavy listeners, plus lighter ones.
    plays = (
        rows_with_total(1059637, 359, 674412)
        + rows_with_total(2064012, 58, 548427)
        + rows_with_total(2069337, 259, 393515)
        + rows_with_total(7, 10, 1000)
        + [(8, 1, None)]
    )
    folder = write_folder(str(tmp_path / "data"), {"artist_plays": plays, "artist_aliases": [(1000, 1001)]})
    out = str(tmp_path / "out")
    lines = [r["line"] for r in reports.top_listeners_report(spark, folder, out).orderBy("position").collect()]
    assert lines == [
        "User 1059637 has a total play count of 674412 and a mean play count of 1878.",
        "User 2064012 has a total play count of 548427 and a mean play count of 9455.",
        "User 2069337 has a total play count of 393515 and a mean play count of 1519.",
    ]
    text = [r["value"] for r in spark.read.text(f"{out}/report").collect()]
    assert text == lines


def test_sweep_line_format(spark):
    df = spark.createDataFrame([(2, 0.0904312), (10, 0.0952941), (20, 0.0902479)], "rank int, score double")
    got = [r[0] for r in df.select(F.format_string(reports.RANK_LINE, "rank", "score")).collect()]
    assert got == [
        "The model score for rank 2 is 0.090431",
        "The model score for rank 10 is 0.095294",
        "The model score for rank 20 is 0.090248",
    ]
