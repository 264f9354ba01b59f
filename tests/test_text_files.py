"""Writing and loading delivered text files."""

from __future__ import annotations

import os

import pytest

from encore.operators.aliases import canonical_plays
from encore.plans.loading import load_text_folder, make_small_files
from encore.plans.oracles import sql_text
from encore.sources import lines as L
from encore.sources.loaders import MalformedLinesError
from encore.sources.tables import ListeningData
from tests.conftest import assert_same_rows, duck_for

PLAYS = {"p-1.txt": ["1 10 5", "\t2  11\t7 later fields\r", "", "3 12", "+4 10 -1"], "p-2.txt": ["1 10 5", "5 20 1.5", "6 13 9223372036854775808"]}
ARTISTS = {"a-1.txt": ["10\tTen\tmore", " 11 \t", "12 no tab", "10\t \"Ten\" "]}
ALIASES = {"b-2.txt": ["10\t21"], "b-1.txt": ["10\t20", "11\t12", "12\t13", "x\t1", "10\t"]}


def write(folder, kinds):
    for kind, files in kinds.items():
        os.makedirs(f"{folder}/{kind}")
        for name, lines in files.items():
            with open(f"{folder}/{kind}/{name}", "w", newline="") as f:
                f.write("".join(line + "\n" for line in lines))


@pytest.mark.parametrize("split", [7, 20, 10**8])
def test_rows_do_not_depend_on_how_files_are_cut(spark, tmp_path, split):
    write(str(tmp_path), {"plays": PLAYS, "artists": ARTISTS, "aliases": ALIASES})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        got = load_text_folder(spark, str(tmp_path), str(tmp_path / "out"))
        assert got.columns == ["user_id", "artist_id", "play_count"]
        # The last alias of 10 is in the later file; 11 is mapped once, not on to 13.
        assert sorted(map(tuple, got.collect())) == [(1, 21, 5), (1, 21, 5), (2, 12, 7), (4, 21, -1)]
        names = spark.read.parquet(str(tmp_path / "out/catalog/catalog")).collect()
        assert sorted(map(tuple, names)) == [(10, ' "Ten" '), (11, "")]
        bad = spark.read.parquet(str(tmp_path / "out/plays/quarantine")).collect()
        assert {(r.file_name, r.line_no) for r in bad} == {("p-1.txt", 3), ("p-1.txt", 4), ("p-2.txt", 2), ("p-2.txt", 3)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("kind", ["plays", "artists", "aliases"])
def test_mode_fail_writes_nothing(spark, tmp_path, kind):
    good = {"plays": {"p": ["1 2 3"]}, "artists": {"a": ["1\tone"]}, "aliases": {"b": ["1\t2"]}}
    write(str(tmp_path / "good"), good)
    assert load_text_folder(spark, str(tmp_path / "good"), str(tmp_path / "one"), "fail").collect() == [(1, 2, 3)]
    write(str(tmp_path / "bad"), good | {kind: {"f": ["1 2 3", "1\t2", "nothing"]}})
    with pytest.raises(MalformedLinesError):
        load_text_folder(spark, str(tmp_path / "bad"), str(tmp_path / "two"), "fail")
    assert not os.path.exists(tmp_path / "two")


def test_written_files_read_back_the_same(spark, small_dir, tmp_path):
    lines = ListeningData(spark, small_dir).play_lines
    L.write_text_files(lines.repartition(5), str(tmp_path / "files"))
    folders = [d for d in os.listdir(tmp_path / "files") if d.startswith("file_name=")]
    assert len(folders) == lines.select("file_name").distinct().count()
    assert all(len([f for f in os.listdir(tmp_path / "files" / d) if f.endswith(".txt")]) == 1 for d in folders)
    back = L.read_text_files(spark, str(tmp_path / "files"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.select(back.columns).collect()))


def test_small_files_load_to_the_same_plays(spark, any_dir, tmp_path):
    lines = make_small_files(spark, any_dir, str(tmp_path / "small"))
    assert_same_rows(lines, duck_for(any_dir), sql_text("make_small_files"))
    small = load_text_folder(spark, str(tmp_path / "small"), str(tmp_path / "out"), "fail")
    d = ListeningData(spark, any_dir)
    whole = canonical_plays(d.plays, d.aliases).join(small.select("user_id").distinct(), "user_id", "left_semi")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, whole.select(small.columns).collect()))
