"""Column-level helpers built from Spark's built-in functions.

All of them stay inside whole-stage code generation except ``fold_text``, which needs
Unicode decomposition that Spark has no built-in for and therefore runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is.

    Works on the stored microseconds since the epoch, so the result does not move
    when a cluster runs with a local session time zone.
    """
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Round to ``scale`` digits, exact halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), scale)


def exact_sum(c: Column | str) -> Column:
    """Sum of money amounts in decimal arithmetic: the same in any order of the rows."""
    return F.sum(_col(c).cast("decimal(28,8)")).cast("double")


def percent_text(c: Column | str) -> Column:
    """Whole-number percentage text such as ``'7%'``, halves rounded to even."""
    return F.concat(round_half_even(c).cast("bigint").cast("string"), F.lit("%"))


def _make_fold_text():
    """Build the folding UDF from a local function, so it is shipped to Python workers by
    value and they need no copy of this package."""

    def fold_series(s: pd.Series) -> pd.Series:
        import unicodedata

        def fold(v: str) -> str:
            decomposed = unicodedata.normalize("NFD", v)
            bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(bare.lower().split())

        return s.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, T.StringType())


fold_text = _make_fold_text()
fold_text.__doc__ = """Fold spelling variants of a name: drop accents (NFD, combining marks removed),
lower-case, trim and collapse inner runs of white space to one space."""
