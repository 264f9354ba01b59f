"""Is one model better than another, or only on these users? A bootstrap over users.

Redrawing all users with replacement gives each user a count that is close to
Poisson with mean 1, independent of all others. So every user gets its counts for
all redraws from a hash of its id, and all redraws are summed in one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances of a Poisson count with mean 1 to be at most 0, 1, 2, ...
CHANCES = np.cumsum([np.exp(-1) / float(np.prod(np.arange(1, k + 1))) for k in range(18)])
#: Differences are summed as integers of this unit, so that sums don't depend on their order.
UNIT = 2.0**-30


def poisson_counts(ids: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """How often each id is drawn in each redraw; the same in every run."""
    with np.errstate(over="ignore"):
        x = ids.astype(np.uint64)[:, None] * np.uint64(redraws) + np.arange(redraws, dtype=np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        # The finalizer of SplitMix64.
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return np.searchsorted(CHANCES, (x >> np.uint64(11)) * 2.0**-53, side="right")


def mean_differences(differences: DataFrame, keys: list[str], redraws: int = 2000, seed: int = 345) -> DataFrame:
    """Mean of ``difference`` over users per key, with its 95 % interval over redraws.

    ``differences`` holds one row per key and ``user_id``. Returns the keys,
    ``n_users, difference, low, high`` and ``significant``: 0 lies outside.
    """

    def run(batches):
        for batch in batches:
            for key, rows in batch.groupby(keys):
                for at in range(0, len(rows), 1000):
                    part = rows.iloc[at : at + 1000]
                    counts = poisson_counts(part["user_id"].to_numpy(np.int64), redraws, seed)
                    value = np.rint(part["difference"].to_numpy() / UNIT).astype(np.int64)
                    out = {"redraw": np.arange(redraws), "total": value @ counts, "drawn": counts.sum(axis=0)}
                    yield pd.DataFrame(dict(zip(keys, key)) | out)

    kinds = ", ".join(f"{k} {differences.schema[k].dataType.simpleString()}" for k in keys)
    sums = differences.select(*keys, "user_id", "difference").mapInPandas(run, f"{kinds}, redraw int, total long, drawn long")
    means = sums.groupBy(*keys, "redraw").agg(F.try_divide(F.sum("total") * UNIT, F.sum("drawn")).alias("mean"))
    ends = means.groupBy(*keys).agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    mean = F.sum(F.rint(F.col("difference") / UNIT).cast("long")) * UNIT / F.count(F.lit(1))
    found = differences.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"), mean.alias("difference"))
    low, high = F.col("ends")[0], F.col("ends")[1]
    return found.join(ends, keys).select(*keys, "n_users", "difference", low.alias("low"), high.alias("high"), ((low > 0) | (high < 0)).alias("significant"))
