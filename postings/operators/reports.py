"""Reports over the store: per-site outcomes, daily metrics, roll-ups, funnels, status frames and
form-time quantiles. All are map-side-combined aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.strings import utc_date


def application_summary(apps: DataFrame) -> DataFrame:
    s = F.col("status")
    agg = apps.groupBy("job_site_id").agg(
        F.count_if(s == "success").alias("success"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "skipped").alias("skipped"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "job_site_id", "success", "failed", "skipped",
        (F.col("total") - F.col("success") - F.col("failed") - F.col("skipped")).alias("other"),
        (F.col("success") + F.col("failed")).alias("attempted"),
        "total",
    )


def _attempt_aggs():
    s = F.col("status")
    attempted = s.isin("success", "failed")
    return [
        F.count_if(attempted).alias("attempted"),
        F.count_if(s == "success").alias("succeeded"),
        F.count_if(s == "failed").alias("failed"),
        F.avg(F.when(attempted, F.col("duration_sec"))).alias("avg_seconds"),
    ]


def daily_site_metrics(listings: DataFrame, apps: DataFrame) -> DataFrame:
    """Per (UTC run date, site): listings found, applications attempted/succeeded/failed, mean form time."""
    found = listings.groupBy(utc_date("created_at").alias("run_date"), "job_site_id").agg(
        F.count(F.lit(1)).alias("found"))
    a = apps.groupBy(utc_date("applied_at").alias("run_date"), "job_site_id").agg(*_attempt_aggs())
    j = found.join(a, ["run_date", "job_site_id"], "full_outer")
    return j.select(
        "run_date", "job_site_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["found", "attempted", "succeeded", "failed"]],
        "avg_seconds",
    )


def daily_metrics_rollup(apps: DataFrame) -> DataFrame:
    """Application metrics at (site, day), day and grand-total level via ROLLUP."""
    a = apps.select(utc_date("applied_at").alias("run_date"), "job_site_id", "status", "duration_sec")
    r = a.rollup("run_date", "job_site_id").agg(F.grouping_id().alias("_g"), *_attempt_aggs())
    level = F.when(F.col("_g") == 0, "site_day").when(F.col("_g") == 1, "day").otherwise("total")
    return r.select(level.alias("level"), "run_date", "job_site_id", "attempted", "succeeded", "failed", "avg_seconds")


def site_funnel(sites: DataFrame, listings: DataFrame, apps: DataFrame) -> DataFrame:
    l = listings.groupBy("job_site_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("status") == "applied").alias("applied_listings"))
    a = apps.groupBy("job_site_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("_failed"),
    )
    s = sites.select(F.col("id").alias("job_site_id"), F.lit(True).alias("known_site"))
    j = s.join(l, "job_site_id", "full_outer").join(a, "job_site_id", "full_outer")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    decided = z("successes") + z("_failed")
    return j.select(
        "job_site_id",
        F.coalesce("known_site", F.lit(False)).alias("known_site"),
        z("listings").alias("listings"),
        z("applied_listings").alias("applied_listings"),
        z("applications").alias("applications"),
        z("successes").alias("successes"),
        F.when(decided > 0, z("successes") / decided).alias("success_rate"),
        F.when(z("listings") > 0, z("applied_listings") / z("listings")).alias("listing_conversion"),
    )


def status_breakdown(df: DataFrame, section: str) -> DataFrame:
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(section).alias("section"), F.coalesce("status", F.lit("(null)")).alias("label"), "value")


def status_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (section, label, value): table row counts, listing and application status counts, sites
    with their active flag."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("value")).select(F.lit("table").alias("section"), F.lit(name).alias("label"), "value")
        for name, df in tables.items()
    ]
    parts.append(status_breakdown(tables["listing_queue"], "listing_status"))
    parts.append(status_breakdown(tables["application_log"], "application_status"))
    parts.append(tables["career_sites"].select(
        F.lit("site").alias("section"), F.col("id").cast("string").alias("label"),
        F.when(F.col("is_active"), 1).otherwise(0).cast("bigint").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def form_time_quantiles(apps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: count and approximate median and 90th percentile of form time (rank error about
    1/accuracy), from mergeable quantile sketches."""
    a = apps.where(F.col("duration_sec").isNotNull())
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return a.groupBy("job_site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "job_site_id", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def recent_applications(apps: DataFrame, n: int = 10) -> DataFrame:
    """The n newest applications (ties: smaller id first) with their position; a top-k, not a sort."""
    top = apps.select("id", "job_site_id", "status", "applied_at").orderBy(F.col("applied_at").desc(), "id").limit(n)
    rows = top.withColumn("_k", F.struct(F.col("applied_at"), (-F.col("id")).alias("i")))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("_k").desc())  # at most n rows after the top-k
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "id", "job_site_id", "status", "applied_at")
