"""Report jobs: the listener profile and the whole recommender run.

Report line formats:
    User <id> has a total play count of <total> and a mean play count of <mean>.
    The model score for rank <rank> is <score to six decimals>
    Artist <position>: <name>
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import aliases as al
from encore.operators import stats as st
from encore.plans.modeling import ModelSelection, als_recommend_named, selection_state
from encore.session import new_run_dir
from encore.sources.store import finish, finished, read_parquet, result, write_parquet
from encore.sources.tables import ListeningData

TOP_USER_LINE = "User %d has a total play count of %d and a mean play count of %d."
RANK_LINE = "The model score for rank %d is %.6f"
ARTIST_LINE = "Artist %d: %s"


def top_listener_lines(plays: DataFrame, n: int = 3) -> DataFrame:
    """(position, line) for the n heaviest listeners."""
    top = st.top_listeners(plays, n)
    return top.select(
        F.col("rank").alias("position"),
        F.format_string(TOP_USER_LINE, F.col("user_id"), F.col("total_plays"), F.col("mean_plays")).alias("line"),
    )


def top_listeners_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile job: read with explicit schemas, canonicalize, report the top three.

    Writes the lines as a text file (in position order) and as a table, and
    returns the table.
    """
    out = out_dir or new_run_dir(spark, "top_listeners_report")
    d = ListeningData(spark, data_dir)
    lines = top_listener_lines(al.canonicalize(d.plays, d.aliases), 3)
    write_parquet(lines, f"{out}/lines")
    table = read_parquet(spark, f"{out}/lines")
    table.orderBy("position").select("line").coalesce(1).write.mode("errorifexists").text(f"{out}/report")
    return table


def recommender_end_to_end(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The whole recommender, resumable after a stop.

    Loads and canonicalizes the plays, profiles the heaviest listeners,
    splits 40/40/20, sweeps ranks 2/10/20 on validation, tests the best
    model and names its top five artists for the heaviest listener. State
    (splits, models, scores, recommendations) lives in ``state_dir``; a
    rerun with the same folder skips every finished step. Returns the report
    as (section, position, line).
    """
    state = (state_dir or selection_state(spark, data_dir)).rstrip("/")
    d = ListeningData(spark, data_dir)
    profile_path = f"{state}/profile"
    if not finished(spark, profile_path):
        finish(top_listener_lines(al.canonicalize(d.plays, d.aliases), 3), profile_path)
    job = ModelSelection(spark, data_dir, state)
    parts = job.splits()
    sizes_path = f"{state}/split_sizes"
    if not finished(spark, sizes_path):
        sized = None
        for name in ("train", "validation", "test"):
            part = parts[name].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("split"), "n_rows")
            sized = part if sized is None else sized.unionByName(part)
        finish(sized.coalesce(1), sizes_path)
    selection = job.run()
    named = als_recommend_named(spark, data_dir, state)

    order = F.array(F.lit("train"), F.lit("validation"), F.lit("test"))
    sections = [
        result(spark, profile_path).select(F.lit("top_listeners").alias("section"), "position", "line"),
        result(spark, sizes_path).select(
            F.lit("split_sizes").alias("section"),
            F.array_position(order, F.col("split")).cast("int").alias("position"),
            F.format_string("%s has %d rows", F.col("split"), F.col("n_rows")).alias("line"),
        ),
        selection.select(
            F.lit("rank_sweep").alias("section"),
            F.col("rank").alias("position"),
            F.format_string(RANK_LINE, F.col("rank"), F.col("validation_score")).alias("line"),
        ),
        selection.where("is_best").select(
            F.lit("best_model_test").alias("section"),
            F.col("rank").alias("position"),
            F.format_string("The test score of the best model (rank %d) is %.6f", F.col("rank"), F.col("test_score")).alias(
                "line"
            ),
        ),
        named.select(
            F.lit("recommendations").alias("section"),
            "position",
            F.format_string(ARTIST_LINE, F.col("position"), F.coalesce(F.col("artist_name"), F.lit(""))).alias("line"),
        ),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
