"""Operators over the site / listing / application store: lookups, anti-joins, upserts, caps and
the application run plan.

The store has no MERGE-capable table format, so every state change is expressed as a new version of
a table (old rows unchanged + new or updated rows) that the caller writes and swaps in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions import urls as U
from ..functions.strings import job_key, lines_of, nonempty, ustrip, utc_date
from .ordered import hour_bucket, number_within

NO_CAP = 999999
DEFAULT_CAP = 10


def active_sites(sites: DataFrame, name: str | None = None) -> DataFrame:
    out = sites.where(F.col("is_active"))
    if name is not None:
        out = out.where(F.lower(F.col("company_name")).contains(name.lower()))
    return out.select("id", "company_name", "domain", "ats_platform_id", "max_applications_per_run")


def listings_by_status(listings: DataFrame, status: str | None = "failed") -> DataFrame:
    out = listings if status is None else listings.where(F.col("status") == status)
    return out.select("id", "job_site_id", "external_job_id", "status", "attempts")


def sites_with_platform(sites: DataFrame, platforms: DataFrame) -> DataFrame:
    """Each site with its platform's name, handler and headless flag (null when missing)."""
    p = platforms.select(
        F.col("id").alias("_pid"), F.col("name").alias("platform_name"), "class_handler", "is_headless_required"
    )
    return sites.join(p, sites["ats_platform_id"] == p["_pid"], "left").select(
        F.col("id").alias("site_id"), "company_name", "platform_name", "class_handler", "is_headless_required"
    )


def site_selector_map(sites: DataFrame, selectors: DataFrame) -> DataFrame:
    """Per site, a map type -> config_json; among rows of one type the largest id wins."""
    latest = (
        selectors.where(F.col("job_site_id").isNotNull())
        .groupBy("job_site_id", "type")
        .agg(F.max_by("config_json", "id").alias("config_json"))
        .groupBy("job_site_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("type", "config_json"))).alias("selectors"))
    )
    j = sites.select(F.col("id").alias("site_id")).join(
        latest, F.col("site_id") == F.col("job_site_id"), "left"
    )
    return j.select("site_id", F.coalesce("selectors", F.create_map().cast("map<string,string>")).alias("selectors"))


def successful_applications(apps: DataFrame) -> DataFrame:
    return apps.where(F.col("status") == "success")


def not_yet_applied(listings: DataFrame, apps: DataFrame) -> DataFrame:
    """Listings with no successful application, matched by listing id or by job URL."""
    ok = successful_applications(apps)
    by_id = ok.select(F.col("job_listing_id").alias("id")).where(F.col("id").isNotNull())
    by_url = ok.select(F.col("job_url")).where(F.col("job_url").isNotNull())
    return listings.join(by_id, "id", "left_anti").join(by_url, "job_url", "left_anti")


def listing_per_url(listings: DataFrame) -> DataFrame:
    """Per job URL: the smallest listing id, its status and the number of listings with that URL."""
    return (
        listings.where(F.col("job_url").isNotNull())
        .groupBy("job_url")
        .agg(F.min_by(F.struct("id", "status"), F.col("id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("job_url", F.col("first.id").alias("listing_id"), F.col("first.status").alias("listing_status"),
                F.col("n").alias("listings_with_url"))
    )


def applications_with_listing(apps: DataFrame, listings: DataFrame) -> DataFrame:
    j = apps.select("id", "job_url").join(listing_per_url(listings), "job_url", "left")
    return j.select("id", "listing_id", "listing_status",
                    F.coalesce("listings_with_url", F.lit(0)).cast("bigint").alias("listings_with_url"))


def record_applications(apps: DataFrame, listings: DataFrame) -> DataFrame:
    """Successful applications linked to the smallest listing id with the same job URL."""
    ok = successful_applications(apps).select(
        "id", "job_site_id", "job_title", "job_url", "status", "applied_at"
    )
    j = ok.join(listing_per_url(listings).select("job_url", "listing_id"), "job_url", "left")
    return j.select("id", "job_site_id", F.col("listing_id").alias("job_listing_id"), "job_title", "job_url",
                    "status", "applied_at")


def discover_listings(listings: DataFrame, hits: DataFrame, site_id: int, now, max_id: int | None,
                      base: str = rules.BOARD_BASE) -> DataFrame:
    """New listing rows for postings of ``hits`` not yet tracked for ``site_id``.

    One row per unseen key by its first card; ids continue after ``max_id`` in first-card order.
    The result holds only the new rows; the caller appends them to the current version."""
    cards = hits.select("seq", "job_id", "external_id", "href", "card_text").withColumn("job_key", job_key())
    first = (
        cards.where(F.col("job_key").isNotNull())
        .groupBy("job_key")
        .agg(F.min_by(F.struct("seq", "href", "card_text"), F.col("seq")).alias("f"))
    )
    tracked = (
        listings.where(F.col("job_site_id") == site_id)
        .select(ustrip("external_job_id").alias("job_key"))
        .where(F.col("job_key") != "")
    )
    new = first.join(tracked, "job_key", "left_anti").select("job_key", F.col("f.seq").alias("seq"),
                                                              "f.href", "f.card_text")
    numbered = number_within(new, ["seq"], name="_rank")
    title = F.get(F.filter(lines_of("card_text"), lambda x: ~x.rlike(r"(?U)^\d+[hdmw]$")), 0)
    return numbered.select(
        (F.lit(max_id or 0).cast("bigint") + F.col("_rank")).alias("id"),
        F.lit(site_id).cast("int").alias("job_site_id"),
        F.col("job_key").alias("external_job_id"),
        title.alias("job_title"),
        U.absolute_url("href", base).alias("job_url"),
        F.lit("discovered").alias("status"),
        F.lit(0).cast("int").alias("attempts"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(now).cast("timestamp").alias("created_at"),
        F.lit(now).cast("timestamp").alias("updated_at"),
    )


def increment_value(text) -> Column:
    """Attempts increment: stripped integer text, anything else 0."""
    s = ustrip(text)
    return F.coalesce(F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int")), F.lit(0))


def fold_status_updates(updates: DataFrame) -> DataFrame:
    """Per listing key (site, stripped external id): summed increments and the last status, error
    and time by (updated_at, update_id). All aggregates combine map-side, so a listing with many
    updates does not load one task."""
    u = updates.select(
        "job_site_id",
        ustrip("external_job_id").alias("key"),
        increment_value(F.col("attempts_increment")).alias("inc"),
        F.struct("updated_at", "update_id", "status").alias("ev"),
        F.when(F.col("error").isNotNull(), F.struct("updated_at", "update_id", "error")).alias("err"),
    )
    return u.groupBy("job_site_id", "key").agg(
        F.sum("inc").alias("inc"), F.max("ev").alias("last"), F.max("err").alias("last_err")
    )


def apply_status_updates(listings: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new listing version, unmatched updates)."""
    folded = fold_status_updates(updates)
    l = listings.withColumn("key", ustrip("external_job_id"))
    j = l.join(folded, ["job_site_id", "key"], "left")
    has = F.col("last").isNotNull()
    new_version = j.select(
        "id",
        "job_site_id",
        "external_job_id",
        "job_title",
        "job_url",
        F.when(has, F.col("last.status")).otherwise(F.col("status")).alias("status"),
        F.when(has, (F.coalesce(F.col("attempts"), F.lit(0)) + F.col("inc")).cast("int"))
        .otherwise(F.col("attempts")).alias("attempts"),
        F.coalesce(F.col("last_err.error"), F.col("last_error")).alias("last_error"),
        "created_at",
        F.when(has, F.col("last.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    keys = l.select("job_site_id", "key").distinct()
    unmatched = updates.withColumn("key", ustrip("external_job_id")).join(keys, ["job_site_id", "key"], "left_anti")
    return new_version, unmatched.drop("key")


def tracker_update_report(new_version: DataFrame, unmatched: DataFrame) -> DataFrame:
    cols = ["job_site_id", "external_job_id", "status", "attempts", "last_error", "updated_at"]
    a = new_version.select("id", F.lit(None).cast("bigint").alias("update_id"), F.lit(True).alias("matched"), *cols)
    b = unmatched.select(
        F.lit(None).cast("bigint").alias("id"), "update_id", F.lit(False).alias("matched"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("job_site_id", "int"), ("external_job_id", "string"),
                                                     ("status", "string"), ("attempts", "int"),
                                                     ("last_error", "string"), ("updated_at", "timestamp")]],
    )
    return a.unionByName(b)


def render_url_templates(sites: DataFrame, listings: DataFrame, keyword: str = "data engineer",
                         location: str = "Remote") -> DataFrame:
    s = sites.select(F.col("id").alias("job_site_id"), "search_url_template", "apply_url_template")
    j = listings.select("id", "job_site_id", "external_job_id").join(s, "job_site_id")
    return j.select(
        "id",
        U.fill_template("search_url_template", {"keyword": keyword, "location": location}).alias("search_url"),
        U.fill_template("apply_url_template", {"job_id": ustrip("external_job_id")}).alias("apply_url"),
    )


def listing_ext_ids(listings: DataFrame) -> DataFrame:
    ext = F.coalesce(U.requisition_id("job_url"), U.requisition_id("job_title"), nonempty(ustrip("external_job_id")))
    return listings.select("id", ext.alias("ext"))


def site_cap(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("id").alias("job_site_id"), F.col("max_applications_per_run").alias("cap"))


def cap_per_run(apps: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank of each application within its (site, UTC day) run and whether it is within the cap."""
    a = apps.select("id", "job_site_id", "applied_at", utc_date("applied_at").alias("run_date"))
    ranked = number_within(a, ["applied_at", "id"], group_cols=["job_site_id", "run_date"],
                           bucket=hour_bucket("applied_at"), name="rank")
    j = ranked.join(site_cap(sites), "job_site_id", "left")
    cap = F.coalesce(F.col("cap"), F.lit(DEFAULT_CAP))
    uncapped = cap >= NO_CAP
    return j.select(
        "id",
        F.col("rank").cast("int").alias("rank"),
        (uncapped | (F.col("rank") <= cap)).alias("allowed"),
        F.when(uncapped, F.lit(None)).otherwise(F.greatest(cap - F.col("rank"), F.lit(0))).cast("int").alias("remaining"),
    )


def engine_run_plan(sites: DataFrame, platforms: DataFrame, selectors: DataFrame, listings: DataFrame,
                    apps: DataFrame, name: str | None = None) -> DataFrame:
    """Open, not yet applied listings of active sites, ranked per site by (created_at, id) and capped."""
    s = sites.where(F.col("is_active"))
    if name is not None:
        s = s.where(F.lower(F.col("company_name")).contains(name.lower()))
    p = platforms.select(F.col("id").alias("_pid"), F.col("name").alias("platform"))
    s = s.join(p, s["ats_platform_id"] == p["_pid"], "left").select(
        F.col("id").alias("job_site_id"), "platform", F.col("max_applications_per_run").alias("cap"))
    cfg = (
        selectors.where((F.col("type") == "listing") & F.col("job_site_id").isNotNull())
        .groupBy("job_site_id").agg(F.max_by("config_json", "id").alias("listing_config"))
    )
    s = s.join(cfg, "job_site_id", "left")
    open_l = listings.where(F.col("status").isin("discovered", "ready_to_apply"))
    cand = not_yet_applied(open_l, apps).join(s.select("job_site_id"), "job_site_id", "left_semi")
    ranked = number_within(cand.select("id", "job_site_id", "created_at"), ["created_at", "id"],
                           group_cols=["job_site_id"], bucket=hour_bucket("created_at"), name="rank")
    j = ranked.join(s, "job_site_id")
    cap = F.coalesce(F.col("cap"), F.lit(DEFAULT_CAP))
    return j.where((cap >= NO_CAP) | (F.col("rank") <= cap)).select(
        "job_site_id", F.col("id").alias("listing_id"), F.col("rank").cast("int").alias("rank"), "platform", "listing_config"
    )


def seed_platforms(platforms: DataFrame, seed_names: list[str], now, max_id: int | None) -> DataFrame:
    """Platform rows for seed names not present (exact match), ids continuing after ``max_id`` in seed order."""
    spark = platforms.sparkSession
    seeds = spark.createDataFrame([(i, n) for i, n in enumerate(seed_names, start=1)], "ord INT, name STRING")
    new = seeds.join(platforms.select("name"), "name", "left_anti")
    w = Window.orderBy("ord")  # seed list is a fixed-size parameter, not data
    return new.select(
        (F.lit(max_id or 0) + F.row_number().over(w)).cast("int").alias("id"),
        "name",
        F.lit("handlers.Generic").alias("class_handler"),
        F.lit(True).alias("is_headless_required"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )


OPEN_STATUSES = ["discovered", "ready_to_apply"]


def stale_listings(listings: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Per site: open listings (discovered or ready to apply), how many of them were last updated
    more than ``days`` days before ``as_of``, and the oldest such update."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    open_rows = listings.where(F.col("status").isin(OPEN_STATUSES)).select(
        "job_site_id", "updated_at", (F.col("updated_at") < cutoff).alias("_stale"))
    return open_rows.groupBy("job_site_id").agg(
        F.count(F.lit(1)).alias("open_listings"),
        F.count_if("_stale").alias("stale_listings"),
        F.min(F.when(F.col("_stale"), F.col("updated_at"))).alias("oldest_stale_update"),
    )


def cross_site_duplicates(listings: DataFrame) -> DataFrame:
    """Job URLs listed by more than one career site: number of sites, listings and the sorted site
    ids. A URL's site set is bounded by the number of sites, so a URL shared by many listings
    still aggregates to a small row (partial aggregation before the shuffle)."""
    l = listings.where(F.col("job_url").isNotNull() & (F.col("job_url") != ""))
    per_url = l.groupBy("job_url").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("job_site_id")).alias("site_ids"),
    )
    return per_url.where(F.size("site_ids") > 1).select(
        "job_url", F.size("site_ids").cast("bigint").alias("sites"), "listings", "site_ids")
