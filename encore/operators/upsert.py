"""Upserts of delivered rows into snapshot tables, last delivery winning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(base: DataFrame, updates: DataFrame, keys: list) -> DataFrame:
    """Replace every base row of a key given by ``updates``; keep the rest.

    ``updates`` holds one row per key. Base rows of other keys pass through
    unchanged, repeats and NULLs included. One anti join and a union: the
    base is shuffled once on the keys and never collected.
    """
    cols = base.columns
    kept = base.join(updates.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))
