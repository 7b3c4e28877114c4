"""Versions of a row over time, reduced to those that differ from the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changed_rows(versions: DataFrame, known: DataFrame | None, key: str, order: str, fields: list[str]) -> DataFrame:
    """The rows of ``versions`` (one per ``key`` and ``order``) whose ``fields`` differ from the key's row before.

    ``change`` is 'new' for a key's first row, else 'changed'; ``changed_fields`` names the differing fields in
    alphabetical order. Nulls equal each other. ``known`` holds earlier changes, of which the last one per key
    comes before its versions."""
    rows = versions.select(key, order, F.struct(*fields).alias("_now"), F.lit(False).alias("_known"))
    if known is not None:
        last = known.groupBy(key).agg(F.max_by(F.struct(order, *fields), order).alias("_last"))
        rows = rows.unionByName(last.select(key, f"_last.{order}", F.struct(*[f"_last.{f}" for f in fields]).alias("_now"),
                                            F.lit(True).alias("_known")))
    rows = rows.withColumn("_before", F.lag("_now").over(Window.partitionBy(key).orderBy(order)))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_now.{f}").eqNullSafe(F.col(f"_before.{f}")), F.lit(f)) for f in sorted(fields)]))
    first = F.col("_before").isNull()
    out = rows.where(~F.col("_known")).select(
        key, order, F.when(first, "new").otherwise("changed").alias("change"),
        F.when(first, F.array().cast("array<string>")).otherwise(differing).alias("changed_fields"), "_now.*")
    return out.where("change = 'new' or size(changed_fields) > 0")
