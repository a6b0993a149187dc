"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension the library broadcasts on its own authority.  Anything
# bigger is joined by shuffle (and adaptive execution may still broadcast
# it once the real size is known).
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast after checking its size.

    Counts the rows (cheap for a dimension: Parquet footers and one small
    scan) and only broadcasts when they fit ``max_rows``; otherwise the
    frame is returned unchanged and Spark picks a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (``<=>``).

    Spark still plans this as an equi-join, so it shuffles or broadcasts
    on the keys like any other.
    """
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                      for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def whole_table_window(order_cols=None) -> Window:
    """A window over a whole (already aggregated, small) frame."""
    w = Window.partitionBy()
    return w.orderBy(*order_cols) if order_cols else w
