"""Data-quality checks: the store's declared constraints (enumerations, unique keys, references,
required columns), which Spark tables do not enforce, expressed as queries that return violations."""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .. import rules
from ..session import ship_package

DOMAIN_CHECKS = [
    ("career_sites", "category", rules.SITE_CATEGORIES),
    ("site_selectors", "type", rules.SELECTOR_TYPES),
    ("listing_queue", "status", rules.LISTING_STATUSES),
    ("application_log", "status", rules.APPLICATION_STATUSES),
]

UNIQUE_CHECKS = [
    ("ats_platforms", ["id"]),
    ("career_sites", ["id"]),
    ("site_selectors", ["id"]),
    ("listing_queue", ["id"]),
    ("application_log", ["id"]),
    ("career_sites", ["domain"]),
    ("listing_queue", ["job_site_id", "external_job_id"]),
]

FOREIGN_KEYS = [
    ("career_sites", "ats_platform_id", "ats_platforms"),
    ("site_selectors", "ats_platform_id", "ats_platforms"),
    ("site_selectors", "job_site_id", "career_sites"),
    ("listing_queue", "job_site_id", "career_sites"),
    ("application_log", "job_site_id", "career_sites"),
    ("application_log", "job_listing_id", "listing_queue"),
]

REQUIRED = [
    ("ats_platforms", ["name", "class_handler"]),
    ("career_sites", ["company_name", "domain", "category", "search_url_template"]),
    ("site_selectors", ["type", "config_json"]),
    ("listing_queue", ["job_site_id", "external_job_id", "job_url"]),
    ("application_log", ["job_site_id", "status"]),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, c, allowed in DOMAIN_CHECKS:
        df = tables[t]
        parts.append(df.where(F.col(c).isNotNull() & ~F.col(c).isin(allowed)).select(
            F.lit(t).alias("table_name"), F.col("id").cast("bigint").alias("row_id"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("bad_value")))
    return _union(parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, cols in UNIQUE_CHECKS:
        df = tables[t]
        nn = df
        for c in cols:
            nn = nn.where(F.col(c).isNotNull())
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        parts.append(nn.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") >= 2)
                     .select(F.lit(f"{t}.{'+'.join(cols)}").alias("check_name"), "key_value", "occurrences"))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        c = tables[child].where(F.col(col).isNotNull()).select(F.col("id").cast("bigint").alias("child_id"),
                                                               F.col(col).cast("bigint").alias("missing_value"))
        p = tables[parent].select(F.col("id").cast("bigint").alias("missing_value"))
        parts.append(c.join(p, "missing_value", "left_anti").select(
            F.lit(f"{child}.{col}").alias("reference"), "child_id", "missing_value"))
    return _union(parts)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, cols in REQUIRED:
        for c in cols:
            parts.append(tables[t].where(F.col(c).isNull()).select(
                F.lit(t).alias("table_name"), F.col("id").cast("bigint").alias("row_id"), F.lit(c).alias("column_name")))
    s = tables["site_selectors"]
    parts.append(s.where(F.col("ats_platform_id").isNull() & F.col("job_site_id").isNull()).select(
        F.lit("site_selectors").alias("table_name"), F.col("id").cast("bigint").alias("row_id"),
        F.lit("ats_platform_id|job_site_id").alias("column_name")))
    return _union(parts)


# Parents come before the tables that refer to them.
LOAD_ORDER = ["ats_platforms", "career_sites", "site_selectors", "listing_queue", "application_log"]


def _not_a_constant(name: str):
    raise ValueError(name)


def _strict_json(text: str | None) -> bool:
    """Whether ``text`` is exactly one JSON value; NaN and Infinity, which Python would take, are not JSON."""
    try:
        json.loads(text, parse_constant=_not_a_constant, parse_int=str, parse_float=str)
    except (TypeError, ValueError, RecursionError):
        return False
    return True


@F.pandas_udf(BooleanType())
def is_strict_json(text: pd.Series) -> pd.Series:
    return text.map(_strict_json).astype(bool)


def load_reasons(table: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason``: the first constraint of ``table`` that the row breaks, or null.

    ``accepted`` holds the accepted rows of the tables loaded before, so a rejected parent rejects its
    children. Of several rows with one natural key the smallest id stays."""
    required = [F.col(c).isNull() for t, cols in REQUIRED if t == table for c in cols]
    if table == "site_selectors":
        required.append(F.col("ats_platform_id").isNull() & F.col("job_site_id").isNull())
    domain = [~F.col(c).isin(allowed) for t, c, allowed in DOMAIN_CHECKS if t == table]
    reason = F.when(reduce(lambda a, b: a | b, required), F.lit("required"))
    if domain:
        reason = reason.when(F.coalesce(reduce(lambda a, b: a | b, domain), F.lit(False)), F.lit("domain"))
    out = rows.withColumn("reason", reason)
    if table == "site_selectors":
        ship_package(rows.sparkSession)
        out = out.withColumn("_json", is_strict_json("config_json")).withColumn(
            "reason", F.coalesce("reason", F.when(~F.col("_json"), F.lit("json")))).drop("_json")
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            parents = accepted[parent].select(F.col("id").alias("_parent")).distinct()
            dangling = F.col(column).isNotNull() & F.col("_parent").isNull()
            out = out.join(parents, F.col(column) == F.col("_parent"), "left").withColumn(
                "reason", F.coalesce("reason", F.when(dangling, F.lit("reference")))).drop("_parent")
    for t, key in UNIQUE_CHECKS:
        if t == table and key != ["id"]:
            first = out.where("reason is null").groupBy(*key).agg(F.min("id").alias("_first"))
            out = out.join(first, key, "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col("id") > F.col("_first"), F.lit("duplicate")))).drop("_first")
    return out.select(*rows.columns, "reason")
