"""Row-set operators used across the jobs: first row per key, unseen keys, insert-or-ignore and
keeping concatenated search results.

"First per key" is written as a ``min_by`` aggregate rather than ``row_number()`` over a window:
the aggregate combines on the map side, so a key holding a large share of the rows costs one
partial row per task instead of sending all of its rows to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_present(keys: list[str]) -> Column:
    """All key columns non-null and, for strings, non-empty."""
    conds = [F.col(k).isNotNull() & (F.col(k).cast("string") != "") for k in keys]
    return reduce(lambda a, b: a & b, conds)


def first_per_key(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (ties: any one of them)."""
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def new_rows(incoming: DataFrame, existing: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Incoming rows whose key is not in ``existing``, the first per key by ``order``; rows with a
    null or empty key part are dropped."""
    present = incoming.where(_key_present(keys))
    unseen = present.join(existing.select(*keys).where(_key_present(keys)).distinct(), keys, "left_anti")
    return first_per_key(unseen, keys, order)


def insert_missing(existing: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-or-ignore: every existing row unchanged, plus the given rows whose key is absent."""
    missing = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    return existing.unionByName(missing.select(*existing.columns))


def concat_searches(*results: DataFrame) -> DataFrame:
    """Results of several searches one after another, duplicates kept; columns matched by name,
    a column missing from one result is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
