"""Reproducible hash buckets for splitting play rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The split weights and seed of the train / validation / test split: 40/40/20
# and seed 13. Buckets run from 0 to 9999; train takes the first 4000 and
# validation the next 4000.
SPLIT_NAMES = ("train", "validation", "test")
DEFAULT_WEIGHTS = (40, 40, 20)
DEFAULT_SEED = 13
BUCKETS = 10000


def pair_hash(seed: int, user_id: Column, artist_id: Column) -> Column:
    """0 to 2^32 - 1 from the first 8 hex digits of md5('seed:user:artist')."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), artist_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pair_bucket(seed: int, user_id: Column, artist_id: Column) -> Column:
    """Bucket 0..9999 of a pair, from its hash."""
    return F.pmod(pair_hash(seed, user_id, artist_id), F.lit(BUCKETS))


def bucket_bounds(weights=DEFAULT_WEIGHTS) -> list[int]:
    """Cumulative upper bounds of the weights on the 0..9999 bucket scale."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w
        bounds.append(int(round(acc / total * BUCKETS)))
    return bounds


def split_label(bucket: Column, weights=DEFAULT_WEIGHTS, names=SPLIT_NAMES) -> Column:
    """Split name for a bucket: the first split whose upper bound exceeds it."""
    bounds = bucket_bounds(weights)
    expr = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds[:-1]))):
        expr = F.when(bucket < bound, F.lit(name)).otherwise(expr)
    return expr


def unit_uniform(seed: int, *cols: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    # The low 53 bits of the hash, scaled to [0, 1).
    return F.pmod(h, F.lit(2**53)).cast("double") / float(2**53)
