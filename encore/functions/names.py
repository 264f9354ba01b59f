"""Artist-name normalization for matching names across spellings.

Spark has no Unicode NFKC normalization or full case folding, so these run as
an Arrow-batched pandas UDF: a small per-row helper over whole names.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE = re.compile(r"\s+")
# A trailing ", the" (after case folding) moves to the front as "the ".
_TRAILING_THE = ", the"


def normalize_name_text(name: str | None, move_article: bool = False) -> str | None:
    """NFKC, full case folding, whitespace runs to one space, ends trimmed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).casefold()
    text = _WHITESPACE.sub(" ", text).strip()
    if move_article and text.endswith(_TRAILING_THE):
        text = "the " + text[: -len(_TRAILING_THE)]
    return text


@F.pandas_udf(T.StringType())
def _normalize(names: pd.Series) -> pd.Series:
    return names.map(lambda s: normalize_name_text(s, False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _normalize_with_article(names: pd.Series) -> pd.Series:
    return names.map(lambda s: normalize_name_text(s, True), na_action="ignore")


def normalized_name(name: Column, move_article: bool = False) -> Column:
    """Normalized form of a name column; NULL stays NULL."""
    return (_normalize_with_article if move_article else _normalize)(name)
