"""Periods found in time-ordered events, and figures for date ranges from stored daily summaries.

Events are numbered in hourly slices (``operators.ordered``), so neither one long sequence nor one busy
listing has to pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import ustrip, utc_date
from ..sources.parts import PartedTable
from ..session import saved
from .hits import distinct_cards, keyed
from .ordered import hour_bucket, number_within
from .pages import detect_blocked_pages

BLOCKING_STATUS = (403, 429)
DAY_SUMMARY = "day DATE, cards BIGINT, postings BINARY"
SKETCH_BITS = 13  # 2**13 registers: a standard error of about 1% for the number of distinct postings
TRAILING_DAYS = (1, 7, 28)


def crawl_block_periods(pages: DataFrame) -> DataFrame:
    """Runs of blocked pages in fetch order: the first page, when it began, when the next page that wasn't
    blocked came (null if none did), and how many pages it took."""
    seen = detect_blocked_pages(pages, keep=("fetched_at", "http_status")).select(
        "page_id", "fetched_at", (F.col("blocked") | F.coalesce(F.col("http_status").isin(*BLOCKING_STATUS), F.lit(False))).alias("blocked"))
    at = F.struct("fetched_at", "page_id")
    # the last free page before a page is the same for a whole period and for the free page that ends it
    after = number_within(seen, ["fetched_at", "page_id"], bucket=hour_bucket("fetched_at"),
                          running_max=F.when(~F.col("blocked"), at), running_max_name="free_before")
    periods = after.groupBy("free_before").agg(
        F.min(F.when(F.col("blocked"), at)).alias("first"), F.max(F.when(~F.col("blocked"), F.col("fetched_at"))).alias("free_again"),
        F.count_if("blocked").alias("blocked_pages"))
    return periods.where("blocked_pages > 0").select(
        F.col("first.page_id").alias("first_page_id"), F.col("first.fetched_at").alias("blocked_from"), "free_again", "blocked_pages")


def listing_status_history(updates: DataFrame) -> DataFrame:
    """The periods each listing spent in each status, by the time of the updates and not their arrival."""
    listing = ["job_site_id", "external_job_id"]
    counted = (updates.withColumn("external_job_id", ustrip("external_job_id")).where("external_job_id <> ''")
               .groupBy(*listing, "updated_at").agg(F.max_by("status", "update_id").alias("status")))
    follows = number_within(counted, ["updated_at"], listing, hour_bucket("updated_at"),
                            running_max=F.struct("updated_at", "status"), running_max_name="before")
    begins = ~F.col("status").eqNullSafe(F.col("before.status")) | F.col("before").isNull()
    marked = number_within(follows.select(*listing, "updated_at", "status", begins.alias("begins")), ["updated_at"], listing,
                           hour_bucket("updated_at"), running_max=F.when(F.col("begins"), F.col("updated_at")), running_max_name="earlier")
    # an update counts for its own period, and one that begins a period also ends the one before
    begin, none = F.col("begins"), F.lit(None)
    own = F.struct(F.when(begin, F.col("updated_at")).otherwise(F.col("earlier")).alias("valid_from"), F.col("status"),
                   none.cast("timestamp").alias("valid_to"), F.lit(1).alias("n"))
    ended = F.struct(F.col("earlier").alias("valid_from"), none.cast("string").alias("status"), F.col("updated_at").alias("valid_to"), F.lit(0).alias("n"))
    parts = F.when(begin & F.col("earlier").isNotNull(), F.array(own, ended)).otherwise(F.array(own))
    return marked.select(*listing, F.inline(parts)).groupBy(*listing, "valid_from").agg(
        F.max("status").alias("status"), F.max("valid_to").alias("valid_to"), F.sum("n").alias("updates")).select(
        *listing, "status", "valid_from", "valid_to", "updates")


def day_summaries(hits: DataFrame) -> DataFrame:
    """Per UTC day: the number of keyed cards, and a mergeable sketch of the postings they show."""
    cards = keyed(distinct_cards(hits, "job_id", "external_id", "scraped_at"))
    return cards.groupBy(utc_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("cards"), F.hll_sketch_agg("job_key", SKETCH_BITS).alias("postings"))


def summary_table(spark: SparkSession, folder: str) -> PartedTable:
    return PartedTable(spark, folder, DAY_SUMMARY, lambda: F.col("day"))


def store_day_summaries(hits: DataFrame, folder: str) -> None:
    """Store the summaries of all days that ``hits`` has; each replaces what was stored for its day, so
    ``hits`` must hold the whole of these days. Other days stay as they are."""
    days, table = saved(day_summaries(hits), "day-summaries"), summary_table(hits.sparkSession, folder)
    table.create(days.limit(0))
    table.change(days, lambda old: old.join(days.select("day"), "day", "left_anti").unionByName(days))


def trailing_periods(days: DataFrame, lengths: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """For every stored day, the periods of ``lengths`` days that end on it."""
    return days.select(F.explode(F.array(*[F.date_sub("day", n - 1) for n in lengths])).alias("first_day"), F.col("day").alias("last_day"))


def postings_in_periods(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Cards and estimated distinct postings per period (``first_day, last_day``, both included) from the
    stored daily summaries. A period without cards, or one that ends before it begins, has 0 of both."""
    span = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    by_day = periods.select("first_day", "last_day").distinct().select("*", F.explode_outer(span).alias("day"))
    return by_day.join(days, "day", "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.sum("cards"), F.lit(0)).alias("cards"), F.hll_union_agg("postings").alias("postings")).select(
        "first_day", "last_day", "cards",
        F.when(F.col("cards") > 0, F.hll_sketch_estimate("postings")).otherwise(0).cast("double").alias("postings_est"))
