"""Deterministic integer stand-in factors and dot products.

The stand-in factor of an id is [id%11-5, id%13-6, id%17-8, id%19-9]. Its dot
products are exact integers, so ranking, evaluation and recommendation can be
checked exactly without a trained model; every operator that takes a factor
table accepts these as well as the factors of a fitted ALS model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Moduli and offsets of the four stand-in factor components.
STAND_IN_MODULI = (11, 13, 17, 19)
STAND_IN_OFFSETS = (5, 6, 8, 9)


def stand_in_factor(id_col: Column) -> Column:
    """ARRAY<DOUBLE> stand-in factor of an id column."""
    return F.array(
        *[(F.pmod(id_col, F.lit(m)) - off).cast("double") for m, off in zip(STAND_IN_MODULI, STAND_IN_OFFSETS)]
    )


def stand_in_factors(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Factor table (id, features) for the distinct ids of a DataFrame."""
    return ids.select(F.col(id_col).alias("id")).distinct().select("id", stand_in_factor(F.col("id")).alias("features"))


def dot(a: Column, b: Column, rank: int | None = None) -> Column:
    """Dot product of two equal-length numeric arrays, as DOUBLE.

    With a known ``rank`` the product is unrolled into plain arithmetic on
    array elements, which whole-stage code generation compiles; otherwise a
    higher-order ``aggregate`` handles any length.
    """
    if rank is not None:
        terms = [a.getItem(i).cast("double") * b.getItem(i).cast("double") for i in range(rank)]
        total = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            total = total + t
        return F.when(a.isNotNull() & b.isNotNull(), total)
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
