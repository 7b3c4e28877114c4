"""Operators over search hits (one row per result card read during a keyword search).

Replayed cards repeat an earlier row exactly, seq included, so every count "per card" is a count of
distinct seq. One promoted posting can be a large share of all cards: aggregations by posting key
use partially-aggregatable functions (count, min, min_by, HyperLogLog) so a hot key is reduced on
the map side before any shuffle, and arrays are only collected over bounded sets (a posting's
distinct keywords).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions import cards as C
from ..functions import urls as U
from ..functions.strings import job_key, lines_of, ustrip, utc_date


def distinct_cards(hits: DataFrame, *cols: str) -> DataFrame:
    """Cards with replays removed, projected to ``cols``. A replay repeats its card exactly, so this is a
    plain distinct, which hashes rows where a choice of one row per seq would sort them."""
    keep = ["seq"] + [c for c in cols if c != "seq"]
    return hits.select(*keep).distinct()


def keyed(hits: DataFrame) -> DataFrame:
    """Hits with ``job_key`` (job_id, else external_id; empty = missing); keyless rows dropped."""
    return hits.withColumn("job_key", job_key()).where(F.col("job_key").isNotNull())


def merge_keyword_hits(hits: DataFrame, carry: tuple = ()) -> DataFrame:
    """One row per posting key: first card (smallest seq) with run_id, href and ``carry`` columns,
    distinct keywords in first-seen order, number of distinct cards and of distinct runs."""
    cols = ["run_id", "href", "keyword", *carry]
    cards = keyed(distinct_cards(hits, "job_id", "external_id", *cols))
    first_fields = ["seq", "run_id", "href", *carry]
    per_kw = cards.groupBy("job_key", "keyword").agg(
        F.min_by(F.struct(*first_fields), F.col("seq")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    per_key = per_kw.groupBy("job_key").agg(
        F.min_by(F.col("first"), F.col("first.seq")).alias("first"),
        F.sum("n").alias("hits"),
        F.array_sort(F.collect_list(F.struct(F.col("first.seq").alias("s"), F.col("keyword").alias("k")))).alias("kw"),
    )
    runs = cards.select("job_key", "run_id").distinct().groupBy("job_key").agg(F.count(F.lit(1)).alias("runs"))
    out = per_key.join(runs, "job_key", "left").select(
        "job_key",
        F.col("first.seq").alias("first_seq"),
        F.col("first.run_id").alias("run_id"),
        F.col("first.href").alias("href"),
        F.transform("kw", lambda x: x["k"]).alias("keywords"),
        F.col("hits").cast("bigint").alias("hits"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        *[F.col(f"first.{c}").alias(c) for c in carry],
    )
    return out


def first_cards(hits: DataFrame, carry: tuple = ()) -> DataFrame:
    """One row per posting key: its first card's ``first_seq``, ``href`` and ``carry`` columns, and its
    distinct keywords in first-seen order. Replays change none of these, so they need no removal."""
    cards = keyed(hits.select("seq", "keyword", *dict.fromkeys(["job_id", "external_id", "href", *carry])))
    per_keyword = cards.groupBy("job_key", "keyword").agg(
        F.min_by(F.struct("seq", "href", *carry), F.col("seq")).alias("first"))
    per_key = per_keyword.groupBy("job_key").agg(
        F.min_by(F.col("first"), F.col("first.seq")).alias("first"),
        F.array_sort(F.collect_list(F.struct(F.col("first.seq").alias("s"), F.col("keyword").alias("k")))).alias("kw"))
    return per_key.select("job_key", F.col("first.seq").alias("first_seq"), "first.href",
                          F.transform("kw", lambda x: x["k"]).alias("keywords"), *[f"first.{c}" for c in carry])


CARD_FIELDS = ["title", "title_parsed", "location", "city", "state", "country", "work_type", "company", "description", "url"]


def with_card_fields(cards: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    """``cards`` (with ``job_key``, ``card_text`` and ``href``) with the fields parsed from them."""
    parsed = cards.withColumn("_lines", lines_of("card_text")).withColumn("_p", C.parse_card_lines("_lines"))
    return parsed.withColumns({
        "title": C.listing_title("card_text", F.col("_p.title_parsed"), F.col("job_key")),
        **{c: F.col(f"_p.{c}") for c in CARD_FIELDS[1:-1]},
        "url": U.absolute_url(F.col("href"), base)})


def ingest_search_hits(hits: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    """Parsed job rows, one per posting key, from each key's first card; keywords merged."""
    merged = first_cards(hits, ("job_id", "external_id", "card_text", "scraped_at"))
    return with_card_fields(merged, base).select(
        "job_key", "job_id", "external_id", *CARD_FIELDS, "keywords", "first_seq", "scraped_at")


def last_cards_by_day(hits: DataFrame) -> DataFrame:
    """Each posting's last card of every UTC day on which cards of it arrived: ``job_key, day, first_seq,
    href, card_text``. Replays change nothing."""
    cards = keyed(hits.select("seq", "job_id", "external_id", "href", "card_text", utc_date("ingested_at").alias("day")))
    last = cards.groupBy("job_key", "day").agg(F.max_by(F.struct("seq", "href", "card_text"), "seq").alias("last"))
    return last.select("job_key", "day", F.col("last.seq").alias("first_seq"), "last.href", "last.card_text")


def keyless_cards(hits: DataFrame) -> DataFrame:
    """Distinct cards without a posting key (rejected by ingestion)."""
    return distinct_cards(hits, "job_id", "external_id").where(job_key().isNull()).select("seq")


def job_ids_from_hrefs(hits: DataFrame) -> DataFrame:
    """Per distinct card: the posting id parsed from href and whether it equals the job_id column."""
    parsed = hits.select(
        "seq", "href", U.job_id_from_href("href").alias("job_id"), F.col("job_id").alias("_table_id")
    ).dropDuplicates(["seq"])
    return parsed.select(
        "seq", "href", "job_id", F.col("job_id").eqNullSafe(F.col("_table_id")).alias("matches_column")
    )


def absolute_links(hits: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    return (
        hits.where(F.col("href").isNotNull())
        .select("seq", U.absolute_url("href", base).alias("url"))
        .dropDuplicates(["seq"])
    )


def parse_titles_legacy(hits: DataFrame) -> DataFrame:
    """Older title parser over each distinct card."""
    lines = hits.select("seq", lines_of("card_text").alias("lines"))
    p = lines.select("seq", C.parse_title_legacy_lines("lines").alias("p")).dropDuplicates(["seq"])
    return p.select("seq", "p.title", "p.location", "p.mode", "p.position_type", "p.company")


def normalize_job_fields(hits: DataFrame) -> DataFrame:
    """Company cleaning, employment mode, position type and detail type per distinct card."""
    lines = hits.select("seq", "card_text", lines_of("card_text").alias("lines"))
    p = lines.select("seq", "card_text", C.parse_card_lines("lines").alias("p"))
    out = p.select(
        "seq",
        C.clean_company(F.col("p.company")).alias("company_clean"),
        C.employment_mode(F.col("p.work_type")).alias("employment_mode"),
        C.position_type(F.col("p.position_line")).alias("position_type"),
        C.detail_type(F.col("card_text")).alias("detail_type"),
    )
    return out.dropDuplicates(["seq"])


def posting_activity(hits: DataFrame) -> DataFrame:
    """Per posting: first/last sighting, distinct runs, cards, UTC days and keywords."""
    cards = keyed(distinct_cards(hits, "job_id", "external_id", "run_id", "keyword", "scraped_at"))
    return cards.groupBy("job_key").agg(
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(utc_date("scraped_at")).alias("days"),
        F.count_distinct("keyword").alias("keywords"),
    )


def search_summary(hits: DataFrame) -> DataFrame:
    """Per run: distinct keywords searched, cards, keyed cards, unique postings, duplicates removed."""
    cards = distinct_cards(hits, "run_id", "keyword", "job_id", "external_id").withColumn("job_key", job_key())
    agg = cards.groupBy("run_id").agg(
        F.count_distinct("keyword").alias("searches"),
        F.count(F.lit(1)).alias("total_hits"),
        F.count("job_key").alias("keyed_hits"),
        F.count_distinct("job_key").alias("unique_postings"),
    )
    return agg.withColumn("duplicates_removed", F.col("keyed_hits") - F.col("unique_postings"))


def hit_latency_by_day(hits: DataFrame) -> DataFrame:
    """Per UTC ingest day: cards, cards over a day late, largest delay, cards scraped after ingest."""
    cards = distinct_cards(hits, "scraped_at", "ingested_at")
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros("scraped_at")) / F.lit(1_000_000))
    return (
        cards.withColumn("day", utc_date("ingested_at"))
        .withColumn("delay", delay)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_if(F.col("delay") > 86400).alias("late_cards"),
            F.max("delay").cast("bigint").alias("max_delay_sec"),
            F.count_if(F.col("scraped_at") > F.col("ingested_at")).alias("negative_delay"),
        )
    )


def approx_postings_per_keyword_day(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (keyword, UTC day): HyperLogLog estimate of distinct postings and exact keyed cards."""
    cards = keyed(distinct_cards(hits, "keyword", "scraped_at", "job_id", "external_id"))
    return (
        cards.groupBy("keyword", utc_date("scraped_at").alias("day"))
        .agg(
            F.approx_count_distinct("job_key", rsd).cast("double").alias("postings_est"),
            F.count(F.lit(1)).alias("cards"),
        )
    )


def run_log_reconcile(run_log: DataFrame, hits: DataFrame) -> DataFrame:
    """Each run in the log or in the hits: logged total vs. distinct postings found."""
    cards = distinct_cards(hits, "run_id", "job_id", "external_id").withColumn("job_key", job_key())
    per_run = cards.groupBy("run_id").agg(
        F.count_distinct("job_key").alias("hit_postings"), F.count(F.lit(1)).alias("hits")
    )
    log = run_log.select("run_id", "jobs_total", F.lit(True).alias("logged"))
    j = log.join(per_run, "run_id", "full_outer")
    return j.select(
        "run_id",
        F.coalesce(F.col("logged"), F.lit(False)).alias("logged"),
        "jobs_total",
        F.coalesce(F.col("hit_postings"), F.lit(0)).cast("bigint").alias("hit_postings"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce(F.col("logged"), F.lit(False))
         & F.coalesce(F.col("jobs_total") == F.coalesce(F.col("hit_postings"), F.lit(0)), F.lit(False))).alias("matches"),
    )


def keyword_overlap(merged: DataFrame) -> DataFrame:
    """Postings shared by each pair of keywords, and postings of each side alone.

    Postings are first grouped by their distinct keyword set (a map-side-combined count), and pairs
    are only formed per distinct set, weighted by its number of postings; no per-posting pairs are
    materialised or shuffled.
    """
    sets = merged.select(F.array_sort(F.array_distinct("keywords")).alias("ks"))
    by_set = sets.groupBy("ks").agg(F.count(F.lit(1)).alias("w"))
    per_kw = by_set.select(F.explode("ks").alias("k"), "w").groupBy("k").agg(F.sum("w").alias("total"))
    pairs = (
        by_set.select(F.posexplode("ks").alias("i", "a"), "ks", "w")
        .select("a", F.explode(F.slice("ks", F.col("i") + 2, F.size("ks"))).alias("b"), "w")
        .groupBy("a", "b")
        .agg(F.sum("w").alias("shared"))
    )
    ta = per_kw.select(F.col("k").alias("a"), F.col("total").alias("ta"))
    tb = per_kw.select(F.col("k").alias("b"), F.col("total").alias("tb"))
    out = pairs.join(ta, "a").join(tb, "b")
    return out.select(
        F.col("a").alias("keyword_a"),
        F.col("b").alias("keyword_b"),
        F.col("shared").cast("bigint").alias("shared"),
        (F.col("ta") - F.col("shared")).cast("bigint").alias("a_only"),
        (F.col("tb") - F.col("shared")).cast("bigint").alias("b_only"),
    )


def unseen_by_url(hits: DataFrame, listings: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    """Cards whose absolute board URL is not a tracked listing URL; the first card per URL."""
    incoming = hits.where(F.col("href").isNotNull()).select(
        U.absolute_url("href", base).alias("url"), "seq", "job_id"
    )
    first = incoming.groupBy("url").agg(F.min_by(F.struct("seq", "job_id"), F.col("seq")).alias("f"))
    tracked = listings.select(F.col("job_url").alias("url")).where(F.col("url").isNotNull())
    return first.join(tracked, "url", "left_anti").select("url", "f.seq", "f.job_id")


def plateau_stop(hits: DataFrame, n: int = 50) -> DataFrame:
    """Per run: first step s in 4..n where the running count of distinct postings equals its value
    three steps earlier (steps are minutes from the run's first keyed card, from 1)."""
    cards = keyed(distinct_cards(hits, "run_id", "job_id", "external_id", "scraped_at"))
    t0 = cards.groupBy("run_id").agg(F.min("scraped_at").alias("t0"))
    step = (F.floor((F.unix_micros("scraped_at") - F.unix_micros("t0")) / F.lit(60_000_000)) + 1).cast("int")
    stepped = cards.join(t0, "run_id").withColumn("step", step)
    seen = stepped.groupBy("run_id", "job_key").agg(F.min("step").alias("step"), F.max("step").alias("latest"))
    new_per_step = seen.groupBy("run_id", "step").agg(F.count(F.lit(1)).alias("new"))
    last = seen.groupBy("run_id").agg(F.max("latest").alias("last_step"))
    grid = last.select(
        "run_id", "last_step",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(n), F.col("last_step") + 3))).alias("step"),
    )
    w = Window.partitionBy("run_id").orderBy("step")
    counts = (
        grid.join(new_per_step, ["run_id", "step"], "left")
        .withColumn("count", F.sum(F.coalesce(F.col("new"), F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("count3", F.lag("count", 3).over(w))
    )
    hit = counts.where((F.col("step") >= 4) & (F.col("count") == F.col("count3")))
    stop = hit.groupBy("run_id").agg(F.min("step").alias("plateau_step"))
    fallback = last.select("run_id", F.least(F.lit(n), F.col("last_step")).alias("fallback_step"))
    chosen = fallback.join(stop, "run_id", "left").select(
        "run_id",
        F.coalesce("plateau_step", "fallback_step").cast("int").alias("stop_step"),
        F.col("plateau_step").isNotNull().alias("plateaued"),
    )
    at = counts.select("run_id", F.col("step").alias("stop_step"), F.col("count").alias("stop_count"))
    return chosen.join(at, ["run_id", "stop_step"], "left").select(
        "run_id", "stop_step", F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"), "plateaued"
    )


def keyword_platform_mix(merged: DataFrame, jobs_first_platform: DataFrame) -> DataFrame:
    """Distinct postings per (keyword, platform bucket); 'missing' for postings not in the jobs file."""
    j = merged.select("job_key", "keywords").join(jobs_first_platform, "job_key", "left")
    return (
        j.select(F.explode(F.array_distinct("keywords")).alias("keyword"),
                 F.coalesce("platform", F.lit("missing")).alias("platform"))
        .groupBy("keyword", "platform")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def keyword_yield_by_week(hits: DataFrame) -> DataFrame:
    """Per keyword and UTC week (Monday first) of a posting's first card: the postings that keyword
    found first. Each posting counts once, for the keyword and week of its smallest-seq card; the
    per-posting first card is a map-side-combined ``min_by``, so a hot posting costs one row."""
    cards = keyed(distinct_cards(hits, "job_id", "external_id", "keyword", "scraped_at"))
    first = cards.groupBy("job_key").agg(F.min_by(F.struct("keyword", "scraped_at"), F.col("seq")).alias("f"))
    day = utc_date(F.col("f.scraped_at"))
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return first.groupBy(F.col("f.keyword").alias("keyword"), monday.alias("week")).agg(
        F.count(F.lit(1)).alias("new_postings"))


def stripped_keyword(col="keyword"):
    return ustrip(col)
