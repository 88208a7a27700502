"""Column shaping: drop, rename and order; widen a record; stamp the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.columns import utc_date


def shape_columns(df: DataFrame, drop=(), rename: dict | None = None, order=None) -> DataFrame:
    """Drop scratch columns, rename, then select ``order`` (all remaining
    columns in their current order when not given)."""
    out = df.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if order is not None:
        out = out.select(*order)
    return out


def record_to_row(df: DataFrame, map_col: str, names: dict, keep=None) -> DataFrame:
    """Widen a label-to-value map into one column per label: ``names`` maps
    each label to its column name; a missing label gives null. A projection,
    so no pivot and no shuffle."""
    keep = [c for c in df.columns if c != map_col] if keep is None else list(keep)
    return df.select(
        *keep, *[F.try_element_at(F.col(map_col), F.lit(label)).alias(col) for label, col in names.items()]
    )


def stamp_date(df: DataFrame, when=None, ts_col: str = "fetched_at", name: str = "Date") -> DataFrame:
    """Add the snapshot day as ``YYYY-MM-DD``: the UTC day of ``ts_col``, or a
    fixed run date ``when`` (a ``datetime.date`` or ISO text)."""
    if when is None:
        return df.withColumn(name, utc_date(ts_col))
    return df.withColumn(name, F.lit(str(when)[:10]))
