"""Search configuration: requests, search URLs, keyword ranks, the per-keyword enrichment order and
its batches, and the coverage of configured keywords by the hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import urls as U
from ..functions.strings import job_key, ustrip
from .hits import distinct_cards
from .ordered import number_within, seq_bucket


def search_requests(config: DataFrame) -> DataFrame:
    """One row per (config_id, position): cleaned keywords in order (blanks dropped, repeats kept),
    falling back to the single keyword, then 'AI'; and the parsed day window."""
    kws = F.filter(F.transform(F.coalesce("search_keywords", F.array().cast("array<string>")), lambda x: ustrip(x)),
                   lambda x: x.isNotNull() & (x != ""))
    single = ustrip("search_keyword")
    chosen = (
        F.when(F.size(kws) > 0, kws)
        .when(single.isNotNull() & (single != ""), F.array(single))
        .otherwise(F.array(F.lit(rules.DEFAULT_KEYWORD)))
    )
    c = config.select("config_id", chosen.alias("kws"), U.date_window_days("date_window").alias("days"))
    return c.select("config_id", F.posexplode("kws").alias("p", "keyword"), "days").select(
        "config_id", (F.col("p") + 1).cast("int").alias("position"), "keyword", "days")


def search_urls(requests: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    return requests.select(
        "config_id", "position", U.normalize_keyword("keyword").alias("query"),
        U.search_url("keyword", "days", base).alias("url"))


def keyword_rank(merged: DataFrame, requests: DataFrame, config_id: int = 1) -> DataFrame:
    """Smallest configured position whose keyword is one of the posting's keywords (null if none)."""
    pos = (requests.where(F.col("config_id") == config_id)
           .groupBy("keyword").agg(F.min("position").alias("position")))
    ex = merged.select("job_key", F.explode("keywords").alias("keyword"))
    return ex.join(pos, "keyword", "left").groupBy("job_key").agg(F.min("position").cast("int").alias("rank"))


def order_per_keyword(merged: DataFrame, requests: DataFrame, config_id: int = 1) -> DataFrame:
    """Postings ordered by keyword rank (unmatched last), then first card; ``order_pos`` from 1."""
    r = keyword_rank(merged, requests, config_id).join(merged.select("job_key", "first_seq"), "job_key")
    rank_key = F.coalesce(F.col("rank"), F.lit(2**31 - 1))
    bucket = F.struct(rank_key.alias("r"), seq_bucket("first_seq").alias("b"))
    out = number_within(r, [rank_key, F.col("first_seq"), F.col("job_key")], bucket=bucket, name="order_pos",
                        total="postings")
    return out


def enrichment_batches(ordered: DataFrame, size: int = 100) -> DataFrame:
    batch = F.ceil(F.col("order_pos") / F.lit(size)).cast("bigint")
    return ordered.select(
        "job_key", "order_pos", batch.alias("batch"),
        ((batch - 1) * size + 1).cast("bigint").alias("batch_start"),
        F.least(batch * size, F.col("postings")).cast("bigint").alias("batch_end"),
    )


def search_config_coverage(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Per configured request: distinct cards of that config whose stripped keyword equals it, and
    their distinct postings."""
    cards = distinct_cards(hits, "config_id", "keyword", "job_id", "external_id").select(
        "config_id", ustrip("keyword").alias("keyword"), job_key().alias("job_key"))
    agg = cards.groupBy("config_id", "keyword").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("job_key").alias("postings"))
    j = requests.select("config_id", "position", "keyword").join(agg, ["config_id", "keyword"], "left")
    return j.select("config_id", "position", "keyword",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"))
