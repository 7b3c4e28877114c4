"""Positions and running scans within ordered groups, without putting a whole group in one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a group to one task: a
group holding a third of all rows would then be processed by a single core. Here rows are numbered
within (group, bucket), where the bucket is a coarse, order-preserving slice of the ordering (a seq
range, an hour), and shifted by the row counts of the earlier buckets of the same group. The
per-bucket summary is small (groups x buckets) and is joined back by (group, bucket).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_BUCKET = 1 << 16


def seq_bucket(col, size: int = SEQ_BUCKET) -> Column:
    """Order-preserving bucket of an integer ordering column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size)).cast("bigint")


def hour_bucket(col) -> Column:
    """Order-preserving bucket of a timestamp ordering column (its hour)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(3_600_000_000)).cast("bigint")


def number_within(
    df: DataFrame,
    order_cols: list,
    group_cols: list | tuple = (),
    bucket: Column | None = None,
    name: str = "position",
    total: str | None = None,
    flag: Column | None = None,
    last_flag: str | None = None,
    running_max: Column | None = None,
    running_max_name: str = "max_before",
) -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` must order rows uniquely within a group (add a tie-break column). ``bucket`` must
    be non-decreasing along that order within each group; by default the first order column is
    bucketed as an integer seq. ``total`` adds the group's row count. With ``flag``, ``last_flag``
    gets the position of the last row at or before this one whose flag is true (null if none).
    With ``running_max``, ``running_max_name`` gets the largest value of that column over the
    group's rows strictly before this one (null for the first row).
    """
    group_cols = list(group_cols)
    if bucket is None:
        first = order_cols[0]
        bucket = seq_bucket(first if isinstance(first, (str, Column)) else F.col(first))
    d = df.withColumn("_bucket", bucket)
    part = [*group_cols, "_bucket"]
    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    d = d.withColumn("_local", F.row_number().over(w_local))
    if flag is not None:
        running = F.max(F.when(flag, F.col("_local"))).over(w_local.rowsBetween(Window.unboundedPreceding, 0))
        d = d.withColumn("_flag_local", running)
    if running_max is not None:
        d = d.withColumn("_rm_value", running_max)
        d = d.withColumn("_rm_local", F.max("_rm_value").over(w_local.rowsBetween(Window.unboundedPreceding, -1)))

    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    if flag is not None:
        summary_aggs.append(F.max("_flag_local").alias("_flag_max"))
    if running_max is not None:
        summary_aggs.append(F.max("_rm_value").alias("_rm_max"))
    summary = d.groupBy(*part).agg(*summary_aggs)
    w_prev = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = w_prev.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if flag is not None:
        summary = summary.withColumn("_flag_carry", F.max(F.col("_offset") + F.col("_flag_max")).over(before))
    if running_max is not None:
        summary = summary.withColumn("_rm_carry", F.max("_rm_max").over(before))
    if total:
        summary = summary.withColumn(total, F.sum("_n").over(Window.partitionBy(*group_cols)))
    summary = summary.drop("_n", "_flag_max", "_rm_max")

    left, right = d.alias("_l"), summary.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in part])
    keep = [F.col(f"_l.{c}") for c in d.columns] + [F.col(f"_r.{c}") for c in summary.columns if c not in part]
    out = left.join(right, cond, "inner").select(*keep)
    out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
    if flag is not None:
        out = out.withColumn(
            last_flag or "last_flag_position",
            F.coalesce(F.col("_offset") + F.col("_flag_local"), F.col("_flag_carry")).cast("bigint"),
        ).drop("_flag_local", "_flag_carry")
    if running_max is not None:
        out = out.withColumn(running_max_name, F.greatest(F.col("_rm_local"), F.col("_rm_carry"))).drop(
            "_rm_value", "_rm_local", "_rm_carry")
    return out.drop("_bucket", "_local", "_offset")


def first_n(df: DataFrame, n: int | None, order_col: str = "seq") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (unique), or all rows when ``n`` is None."""
    if n is None:
        return df
    return number_within(df, [order_col], name="_pos").where(F.col("_pos") <= n).drop("_pos")
