"""Apply links across tables: links found by a click, postings that share an application form, and the
detail pages that are still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import urls as U
from ..functions.strings import job_key, nonempty, ustrip
from .components import connected_components
from .hits import distinct_cards
from .jobs import link_url, read_jobs
from .pages import detect_blocked_pages, listing_ids_in_pages


def landed_links(clicks: DataFrame, pages: DataFrame) -> DataFrame:
    """``job_id, click_id, clicked_at, url`` of the clicks that ended on a specific job posting. The board's
    own pages, blank tabs and share links don't."""
    landed = clicks.where(U.is_job_url("landed_url")).select("page_id", "click_id", "clicked_at", ustrip("landed_url").alias("url"))
    return landed.join(pages.select("page_id", "job_id").where(nonempty("job_id").isNotNull()), "page_id").drop("page_id")


def fill_clicked_links(enriched: DataFrame, clicks: DataFrame, pages: DataFrame) -> DataFrame:
    """Enriched jobs with all their columns, those attempted in vain completed with the link of their earliest
    useful click."""
    first = landed_links(clicks, pages).groupBy(F.col("job_id").alias("job_key")).agg(
        F.min(F.struct("clicked_at", "click_id", "url")).alias("click"))
    j = enriched.join(first, "job_key", "left")
    unlinked = F.coalesce(ustrip("ats_url"), F.lit("")) == ""
    j = j.withColumn("click", F.when(F.col("ats_attempted") & unlinked, F.col("click")))
    found = F.col("click").isNotNull()
    return j.select(
        *[c for c in enriched.columns if c not in ("ats_url", "ats_platform")],
        F.when(found, F.col("click.url")).otherwise(F.col("ats_url")).alias("ats_url"),
        F.when(found, F.coalesce(U.detect_platform(F.col("click.url")), F.lit("unknown"))).otherwise(F.col("ats_platform")).alias("ats_platform"),
        "click.click_id")


def same_job_groups(jobs: DataFrame, attempts: DataFrame, clicks: DataFrame, pages: DataFrame) -> DataFrame:
    """Postings joined by the application links they share, also through other postings. Each link ties its
    postings to the smallest of them, so a link of many postings makes as many edges, not pairs."""
    rows = read_jobs(jobs).select("job_id", "ats_url").unionByName(attempts.select("job_id", "ats_url"))
    known = rows.select("job_id").unionByName(pages.select("job_id")).where("job_id <> ''").distinct()
    links = rows.where("job_id <> ''").distinct().where(U.is_job_url("ats_url")).select("job_id", ustrip("ats_url").alias("url")).unionByName(
        landed_links(clicks, pages).select("job_id", "url")).distinct()
    first = links.groupBy("url").agg(F.min("job_id").alias("first"))
    tied = connected_components(links.join(first, "url").select(F.col("first").alias("a"), F.col("job_id").alias("b")))
    groups = known.join(tied.withColumnRenamed("node", "job_id"), "job_id", "left").select(
        "job_id", F.coalesce("component", "job_id").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("job_id", "group_id", "group_size")


def pages_to_fetch(hits: DataFrame, jobs: DataFrame, pages: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    """Known postings that are neither settled in the jobs file nor have a usable detail page.

    Every source is reduced to counts per key, and the counts are added up: no source is joined to another."""
    carded = distinct_cards(hits, "job_id", "external_id").groupBy(job_key().alias("job_key")).agg(F.count(F.lit(1)).alias("hits"))
    linked = F.coalesce(ustrip(link_url()) != "", F.lit(False))
    filed = jobs.groupBy(job_key().alias("job_key")).agg(
        F.max((F.coalesce("ats_attempted", F.lit(False)) | linked).cast("int")).alias("done"))
    loaded = F.coalesce(F.col("http_status") == 200, F.lit(True)) & ~F.col("blocked")
    fetched = detect_blocked_pages(pages, keep=("job_id", "http_status")).groupBy(nonempty("job_id").alias("job_key")).agg(
        F.count(F.lit(1)).alias("failed_pages"), F.max(loaded.cast("int")).alias("done"))
    linking = listing_ids_in_pages(pages).select("page_id", "job_id").distinct().groupBy(F.col("job_id").alias("job_key")).agg(
        F.count(F.lit(1)).alias("linking_pages"))
    every = carded.unionByName(filed, allowMissingColumns=True).unionByName(fetched, allowMissingColumns=True).unionByName(
        linking, allowMissingColumns=True).where("job_key is not null")
    total = every.groupBy("job_key").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("done", "failed_pages", "hits", "linking_pages")])
    return total.where("done = 0").select(
        "job_key", F.concat(F.lit(base + "/viewjob/"), "job_key").alias("page_url"), "failed_pages", "hits", "linking_pages")
