"""Set-based insert-if-absent: first row per key, anti-join, per-row audit.

Row-by-row inserts against a unique key keep the earliest row of each key and
reject the rest. The same outcome as one shuffle on the key: a combinable aggregate picks the
first row by ``(fetched_at, page_id, row_pos)`` and an anti-join (or a left
join, for the audit) against the distinct stored keys drops what is stored.
Stored keys are reduced to distinct pairs before the join, so retried writes in
the store do not multiply rows, and AQE chooses broadcast or sort-merge by the
measured size of that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_KEYS = ("source_url", "row_key")
DEFAULT_ORDER = ("fetched_at", "page_id", "row_pos")

INSERTED = "inserted"
DUPLICATE = "duplicate"


def first_per_key(df: DataFrame, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> DataFrame:
    """Of the rows sharing a key, the earliest by ``order`` survives.

    ``min_by`` over a struct of the order columns is a map-side-combinable
    aggregate: each task keeps one candidate per key before the shuffle, so a
    key repeated in a third of all rows still sends one row per task.
    """
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("_first")
    )
    return picked.select(*keys, "_first.*").select(*df.columns)


def stored_pairs(existing: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Distinct stored keys; repeated stored rows count once."""
    return existing.select(*keys).dropna().distinct()


def new_rows(df: DataFrame, existing: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Rows whose key is not stored yet (all of them, repeats included)."""
    return df.join(stored_pairs(existing, keys), list(keys), "left_anti").select(*df.columns)


def load_audit(df: DataFrame, existing: DataFrame, keys=DEFAULT_KEYS, order=DEFAULT_ORDER) -> DataFrame:
    """Every input row with ``status``: ``inserted`` if it is the first of its
    key by ``order`` and the key is not stored, else ``duplicate``.

    Inserted rows equal :func:`new_rows` of :func:`first_per_key`, and
    inserted plus duplicate equals the input. The first position per key comes
    from a combinable ``min`` aggregate (one candidate per key per task) rather
    than a window over whole key groups. Rows then meet the winners by position,
    which is unique, so a key holding a large share of all rows is spread evenly.
    """
    position = F.struct(*[F.col(c) for c in order])
    winners = (
        df.groupBy(*keys)
        .agg(F.min(position).alias("_win"))
        .join(stored_pairs(existing, keys), list(keys), "left_anti")
        .select("_win")
    )
    marked = df.withColumn("_pos", position).join(winners, F.col("_pos") == F.col("_win"), "left")
    status = F.when(F.col("_win").isNotNull(), F.lit(INSERTED)).otherwise(F.lit(DUPLICATE))
    return marked.withColumn("status", status).select(*df.columns, "status")
