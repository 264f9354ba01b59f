"""Parsers for delivered text lines: play counts, catalog rows and aliases.

Input is a DataFrame of raw lines, (file_name, line_no, line), as read from
the delivered files (``read_text_files``) or stored in a table. Each parser
returns every line once with its parsed fields and ``reason``: NULL for a
good line, else a short label of the first rule it breaks. ``good`` and
``rejects`` split that result into the load output and the quarantine.

Rules:
  play line     drop one trailing CR; split on runs of spaces and tabs,
                ignoring leading ones; at least three fields; the first three
                are ASCII integers with an optional sign that fit BIGINT.
  catalog line  drop one trailing CR; split on tabs; at least two fields;
                field one an integer (spaces around allowed), field two the
                name kept exactly, possibly empty.
  alias line    as a catalog line, with two integer fields.
Fields after those are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ints import is_integer_text, parse_bigint

# One trailing carriage return (\z is the very end of the text).
_TRAILING_CR = "\r\\z"


def _body(line: Column) -> Column:
    return F.regexp_replace(line, _TRAILING_CR, "")


def _first_failure(*checks) -> Column:
    """The label of the first failing check, or NULL when all pass."""
    expr = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        expr = F.when(~ok, F.lit(label)).otherwise(expr)
    return expr


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, user_id, artist_id, play_count, reason)."""
    body = _body(F.col("line"))
    stripped = F.regexp_replace(body, "^[ \t]+", "")
    fields = F.split(stripped, "[ \t]+")
    n = F.when(stripped == "", F.lit(0)).otherwise(F.size(fields))
    f = [F.when(n > i, F.get(fields, i)) for i in range(3)]
    vals = [parse_bigint(x) for x in f]
    parsed = lines.select("file_name", "line_no", "line", *[v.alias(f"__v{i}") for i, v in enumerate(vals)], n.alias("__n"), *[x.alias(f"__f{i}") for i, x in enumerate(f)])
    reason = _first_failure(
        (F.col("__n") > 0, "blank"),
        (F.col("__n") >= 3, "too_few_fields"),
        (is_integer_text(F.col("__f0")), "user_not_integer"),
        (F.col("__v0").isNotNull(), "user_out_of_range"),
        (is_integer_text(F.col("__f1")), "artist_not_integer"),
        (F.col("__v1").isNotNull(), "artist_out_of_range"),
        (is_integer_text(F.col("__f2")), "count_not_integer"),
        (F.col("__v2").isNotNull(), "count_out_of_range"),
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        F.col("__v0").alias("user_id"),
        F.col("__v1").alias("artist_id"),
        F.col("__v2").alias("play_count"),
        reason.alias("reason"),
    )


def _parse_tab_lines(lines: DataFrame, second_is_integer: bool) -> DataFrame:
    body = _body(F.col("line"))
    fields = F.split(body, "\t", -1)
    has_tab = F.size(fields) >= 2
    f0 = F.get(fields, 0)
    f1 = F.when(has_tab, F.get(fields, 1))
    v0 = parse_bigint(f0, padded=True)
    v1 = parse_bigint(f1, padded=True)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        (body == "").alias("__blank"),
        has_tab.alias("__tab"),
        f0.alias("__f0"),
        f1.alias("__f1"),
        v0.alias("__v0"),
        v1.alias("__v1"),
    )
    checks = [
        (~F.col("__blank"), "blank"),
        (F.col("__tab"), "no_tab"),
        (is_integer_text(F.col("__f0"), padded=True), "id_not_integer"),
        (F.col("__v0").isNotNull(), "id_out_of_range"),
    ]
    if second_is_integer:
        checks += [
            (F.coalesce(F.col("__f1") != "", F.lit(False)), "missing_target"),
            (is_integer_text(F.col("__f1"), padded=True), "target_not_integer"),
            (F.col("__v1").isNotNull(), "target_out_of_range"),
        ]
    return parsed.withColumn("reason", _first_failure(*checks))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, artist_id, artist_name, reason)."""
    parsed = _parse_tab_lines(lines, second_is_integer=False)
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        F.col("__v0").alias("artist_id"),
        F.col("__f1").alias("artist_name"),
        "reason",
    )


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, bad_id, good_id, reason)."""
    parsed = _parse_tab_lines(lines, second_is_integer=True)
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        F.col("__v0").alias("bad_id"),
        F.col("__v1").alias("good_id"),
        "reason",
    )


def good(parsed: DataFrame, *cols: str) -> DataFrame:
    """Rows of good lines, with (file_name, line_no) and the given fields."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *cols)


def rejects(parsed: DataFrame) -> DataFrame:
    """Malformed lines exactly as stored, with the reason: the quarantine."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write (file_name, line_no, line) as one text file per file_name, in line order.

    The text of each file lies in the folder ``file_name=<name>`` of ``path``, which
    must be new. A task streams the sorted lines of a file, so a file may be larger
    than its memory.
    """
    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    ordered.select("file_name", "line").write.partitionBy("file_name").option("lineSep", "\n").mode("errorifexists").text(path)


def read_text_files(spark: SparkSession, paths) -> DataFrame:
    """Raw delivered text files as (file_name, line_no, line).

    Reads plain files, or a folder as ``write_text_files`` makes it. Spark splits
    large files into blocks that different tasks read. Line
    numbers are assembled without sending a file to one task: each block's
    line count and first row id are aggregated (one row per block), a
    running sum over a file's blocks gives each block's offset, and a line's
    number is its block offset plus its position within the block.
    """
    from pyspark.sql import Window

    found = spark.read.option("lineSep", "\n").text(paths)
    name = F.col("file_name").cast("string") if "file_name" in found.columns else F.col("_metadata.file_name")
    raw = found.select(
        name.alias("file_name"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = blocks.select("file_name", "block", "first", (F.sum("n").over(w) - F.col("n")).alias("offset"))
    return raw.join(F.broadcast(offsets), ["file_name", "block"]).select(
        "file_name", (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("bigint").alias("line_no"), "line"
    )


def last_line_wins(rows: DataFrame, keys: list, values: list) -> DataFrame:
    """One row per key with the values of its last line in delivery order.

    Delivery order is file_name ascending, then line_no. ``max_by`` is a
    plain aggregate, so a key repeated many times is combined map-side.
    """
    order = F.struct("file_name", "line_no")
    return rows.groupBy(*keys).agg(*[F.max_by(F.col(v), order).alias(v) for v in values])
