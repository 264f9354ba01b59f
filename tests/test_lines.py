"""Parsing of delivered lines on hand-made rows, including malformed ones."""

from __future__ import annotations

import pytest

from encore.sources import lines as L
from encore.sources import loaders


# All lines below, good and malformed, are made up for these tests.


def lines_df(spark, rows):
    return spark.createDataFrame(
        [("plays-20270101-001.txt", i + 1, r) for i, r in enumerate(rows)], "file_name string, line_no bigint, line string"
    )


def test_play_lines_good_and_bad(spark):
    rows = [
        "7 1 5",
        "7\t11\t2",
        "  7   12 4",
        "\t8 2 9",
        "8 13 2 extra",
        "8 14 3\r",
        "+9 -1 007",
        "",
        "7 1",
        "7 x 3",
        "7 1 2.5",
        "1,2,3",
        "#5 1 1",
        "7 1 99999999999999999999",
        "٣ 1 1",  # an Arabic-Indic digit
        "   ",
    ]
    parsed = L.parse_play_lines(lines_df(spark, rows))
    good = {r["line_no"]: (r["user_id"], r["artist_id"], r["play_count"]) for r in L.good(parsed, "user_id", "artist_id", "play_count").collect()}
    assert good == {
        1: (7, 1, 5),
        2: (7, 11, 2),
        3: (7, 12, 4),
        4: (8, 2, 9),
        5: (8, 13, 2),
        6: (8, 14, 3),
        7: (9, -1, 7),
    }
    bad = {r["line_no"]: r["reason"] for r in L.rejects(parsed).collect()}
    assert set(bad) == set(range(8, 17))
    assert bad[8] == "blank" and bad[16] == "blank"
    assert bad[9] == "too_few_fields"
    assert bad[14] == "count_out_of_range"
    # every line is either good or rejected, once
    assert parsed.count() == len(rows)


def test_catalog_and_alias_lines(spark):
    cat = lines_df(spark, ["1\tAlpha", '2\t"Beta", The', "3\tGamma\textra", "4\tDélta\r", "5\t", " 6 \t  spaced ", "7 Seven", "x\tBad", ""])
    parsed = L.parse_catalog_lines(cat)
    good = {r["artist_id"]: r["artist_name"] for r in L.good(parsed, "artist_id", "artist_name").collect()}
    assert good == {1: "Alpha", 2: '"Beta", The', 3: "Gamma", 4: "Délta", 5: "", 6: "  spaced "}
    assert {r["reason"] for r in L.rejects(parsed).collect()} == {"no_tab", "id_not_integer", "blank"}

    al = lines_df(spark, ["11\t1", "12\t11", "2\t2", "13\t3", "13\t4", "14\t", "15 3", "16\tx"])
    parsed = L.parse_alias_lines(al)
    table = L.last_line_wins(L.good(parsed, "bad_id", "good_id"), ["bad_id"], ["good_id"])
    assert {r["bad_id"]: r["good_id"] for r in table.collect()} == {11: 1, 12: 11, 2: 2, 13: 4}
    assert {r["reason"] for r in L.rejects(parsed).collect()} == {"missing_target", "no_tab", "target_not_integer"}


def test_fail_mode_raises_and_writes_nothing(spark, tmp_path):
    df = lines_df(spark, ["7 1 5", "7 1"])
    with pytest.raises(loaders.MalformedLinesError):
        loaders.load_play_lines(df, str(tmp_path / "out"), mode="fail")
    assert not (tmp_path / "out").exists()


def test_drop_mode_writes_quarantine(spark, tmp_path):
    df = lines_df(spark, ["7 1 5", "7 1", "8 2 3"])
    out = str(tmp_path / "out")
    loaded = loaders.load_play_lines(df, out, mode="drop")
    assert loaded.count() == 2
    q = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["line_no"], r["line"]) for r in q] == [(2, "7 1")]


def test_read_text_files_numbers_lines_and_keeps_cr(spark, tmp_path):
    p = tmp_path / "plays-20270102-001.txt"
    p.write_bytes(b"1 2 3\r\n4 5 6\n\n7 8 9\n")
    df = L.read_text_files(spark, str(p))
    rows = sorted((r["line_no"], r["line"]) for r in df.collect())
    assert rows == [(1, "1 2 3\r"), (2, "4 5 6"), (3, ""), (4, "7 8 9")]
    assert {r["file_name"] for r in df.collect()} == {"plays-20270102-001.txt"}


def test_read_text_files_across_blocks(spark, tmp_path):
    # A made-up delivery file large enough to be read as several blocks.
    p = tmp_path / "plays-20270103-001.txt"
    n = 60000
    p.write_text("".join(f"{i} {i % 97} {i % 13}\n" for i in range(1, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = L.read_text_files(spark, str(p))
        rows = df.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == n
    assert all(int(r["line"].split()[0]) == r["line_no"] for r in rows)
    assert sorted(r["line_no"] for r in rows) == list(range(1, n + 1))


@pytest.mark.parametrize("table_name", ["play_dump_lines", "artist_dump_lines", "alias_dump_lines"])
def test_text_files_round_trip_the_line_table(spark, small_dir, tmp_path, table_name):
    import os

    import pandas as pd

    table = pd.read_parquet(os.path.join(small_dir, f"{table_name}.parquet")).drop_duplicates(["file_name", "line_no"])
    for name, part in table.groupby("file_name"):
        lines = part.sort_values("line_no")
        assert list(lines.line_no) == list(range(1, len(lines) + 1))
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines.line))
    got = {(r["file_name"], r["line_no"], r["line"]) for r in L.read_text_files(spark, str(tmp_path)).collect()}
    want = set(zip(table.file_name, table.line_no.astype(int), table.line))
    assert got == want
