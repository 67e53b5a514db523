"""Ordering and previews of result tables, applied at the output only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_series(df: DataFrame, keys=("obs_date",)) -> DataFrame:
    """Ascending by ``keys`` (by date, or by product and date) for presentation."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def preview(df: DataFrame, keys=("obs_date",), n: int = 5, tail: bool = False) -> DataFrame:
    """The first (or, with ``tail``, the last) ``n`` rows in ``keys`` order.

    A top-k: each task keeps its best ``n`` rows and only those meet in the
    final task, so the preview never sorts the whole table in one place.
    """
    order = [F.col(k).desc() if tail else F.col(k).asc() for k in keys]
    top = df.orderBy(*order).limit(n)
    return sort_series(top, keys)
