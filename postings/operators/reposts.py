"""Postings that were taken down and posted again under a new id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cards import clean_company
from ..functions.strings import PY_WHITESPACE, nonempty, ustrip
from ..session import saved
from .hits import ingest_search_hits, posting_activity
from .ordered import hour_bucket, number_within

ALIKE = ["alike_title", "alike_location", "alike_company"]


def folded(text: Column | str) -> Column:
    """Text compared without regard to case and white space; null if nothing is left."""
    return nonempty(F.lower(ustrip(F.regexp_replace(text, f"[{PY_WHITESPACE}]+", " "))))


def previous_postings(postings: DataFrame) -> DataFrame:
    """``job_key, previous_key``: of the alike postings last seen before this one was first seen, the one
    seen latest (ties: smallest key). Expects ``job_key, first_seen, last_seen`` and the ``ALIKE`` columns."""
    known = postings.dropna(subset=ALIKE)
    gone = known.groupBy(*ALIKE, F.col("last_seen").alias("at")).agg(F.min("job_key").alias("job_key"))
    # one timeline per group of alike postings; at the same time a posting appears before others are gone
    events = known.select(*ALIKE, F.col("first_seen").alias("at"), "job_key", F.lit(False).alias("gone")).unionByName(
        gone.withColumn("gone", F.lit(True)))
    seen = number_within(events, ["at", "gone", "job_key"], ALIKE, hour_bucket("at"),
                         running_max=F.when(F.col("gone"), F.struct("at", "job_key")), running_max_name="before")
    return seen.where(~F.col("gone") & F.col("before").isNotNull()).select("job_key", F.col("before.job_key").alias("previous_key"))


def chain_starts(links: DataFrame) -> DataFrame:
    """``links`` (``job_key, previous_key``) with ``original_key``, where following them ends, and the number
    of steps there. Each round doubles the steps taken, so long chains need few rounds."""
    hops = saved(links.select("job_key", "previous_key", F.col("previous_key").alias("original_key"), F.lit(1).alias("reposts")), "reposts")
    while True:
        onward = hops.select(F.col("job_key").alias("_key"), F.col("original_key").alias("_to"), F.col("reposts").alias("_steps"))
        hops = saved(hops.join(onward, F.col("original_key") == F.col("_key"), "left").select(
            "job_key", "previous_key", F.coalesce("_to", "original_key").alias("original_key"),
            (F.col("reposts") + F.coalesce("_steps", F.lit(0))).alias("reposts"), F.col("_key").isNotNull().alias("moved")), "reposts")
        if hops.where("moved").isEmpty():
            return hops.drop("moved")


def reposted_jobs(hits: DataFrame) -> DataFrame:
    """Every posting that repeats an earlier one with the same title, location and company."""
    parsed = ingest_search_hits(hits).select("job_key", folded("title_parsed").alias(ALIKE[0]), folded("location").alias(ALIKE[1]),
                                             folded(clean_company("company")).alias(ALIKE[2]))
    times = posting_activity(hits).select("job_key", "first_seen", "last_seen")
    return chain_starts(previous_postings(parsed.join(times, "job_key")))
