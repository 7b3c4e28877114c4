"""Operators over the jobs file (one row per job, in file order ``seq``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import cards as C
from ..functions.strings import first_present, job_key, lines_of, nonempty, ustrip, utc_date
from .ordered import first_n, number_within

# ISO-8601 times: date, 'T' or space, time, optional fraction, optional 'Z'.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?Z?$"


def link_url() -> Column:
    """Apply link of a row: ats_url, else the older nested ats.url (empty = missing)."""
    return first_present("ats_url", F.col("ats.url"))


def platform_bucket() -> Column:
    """Platform bucket: ats_platform, else ats.platform, stripped; blank or missing = 'unknown'."""
    p = ustrip(first_present("ats_platform", F.col("ats.platform")))
    return F.when(p.isNull() | (p == ""), F.lit("unknown")).otherwise(p)


def parse_iso_time(text) -> Column:
    """ISO-8601 UTC time with optional fraction (to microseconds) and 'Z', 'T' or space separator;
    null for anything else. Independent of the session time zone."""
    t = F.col(text) if isinstance(text, str) else text
    frac = F.rpad(F.substring(F.regexp_extract(t, ISO_TIME, 3), 1, 6), 6, "0")
    norm = F.concat(F.regexp_extract(t, ISO_TIME, 1), F.lit(" "), F.regexp_extract(t, ISO_TIME, 2),
                    F.lit("."), frac, F.lit("Z"))
    return F.when(t.rlike(ISO_TIME), F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX")))


def flat_fields(base: str = rules.BOARD_BASE) -> dict[str, Column]:
    """The columns in which the flat and the older nested row shape differ, in the flat shape with
    back-filled keys."""
    from_url = nonempty(F.regexp_replace(
        F.substring_index(F.substring_index(F.col("board_url"), "viewjob/", -1), "?", 1), "/+$", ""))
    from_url = F.when(F.col("board_url").contains("viewjob/"), from_url)
    jid = first_present("job_id", "external_id", from_url)
    return {
        "job_id": jid,
        "url": F.coalesce(nonempty("board_url"), F.concat(F.lit(base + "/viewjob/"), jid)),
        "ats_url": link_url(),
        "ats_platform": nonempty(ustrip(first_present("ats_platform", F.col("ats.platform")))),
    }


def flat_jobs(jobs: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    """Jobs-file rows in the flat shape; columns other than keys and links are copied exactly."""
    flat = {name: value.alias(name) for name, value in flat_fields(base).items()}
    return jobs.select(
        "seq", flat["job_id"], "title", flat["url"], flat["ats_url"], flat["ats_platform"], "ats_attempted",
        "source_keywords", "scraped_at", "job_title_parsed", "location", "company", "type", "city", "state", "country",
        "company_description")


def read_jobs(jobs: DataFrame, base: str = rules.BOARD_BASE) -> DataFrame:
    """Both row shapes (flat and older nested link) as one typed flat frame with back-filled keys."""
    flat = {name: value.alias(name) for name, value in flat_fields(base).items()}
    return jobs.select(
        "seq", flat["job_id"], flat["url"], "title", flat["ats_url"], flat["ats_platform"],
        F.coalesce(F.col("source_keywords"), F.array().cast("array<string>")).alias("source_keywords"),
        parse_iso_time("scraped_at").alias("scraped_ts"),
        (F.col("scraped_at").isNotNull() & parse_iso_time("scraped_at").isNull()).alias("bad_time"),
    )


def group_by_platform(jobs: DataFrame) -> DataFrame:
    """One row per job with its platform bucket, its position within the platform by seq and the
    platform's job count."""
    j = jobs.select(
        platform_bucket().alias("platform"),
        "seq",
        job_key().alias("job_key"),
        "title",
        link_url().alias("url"),
        "board_url",
    )
    out = number_within(j, ["seq"], group_cols=["platform"], name="position", total="platform_jobs")
    return out.select(
        "platform", "seq", F.col("position").cast("int").alias("position"), "job_key", "title", "url", "board_url",
        F.col("platform_jobs").cast("bigint").alias("platform_jobs"),
    )


def platform_counts(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy(platform_bucket().alias("platform")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count(link_url()).alias("with_url")
    )


def known_platforms(jobs: DataFrame) -> DataFrame:
    return (
        jobs.select(platform_bucket().alias("platform"))
        .where(F.col("platform") != "unknown")
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .orderBy("platform")
    )


def first_platform_per_key(jobs: DataFrame) -> DataFrame:
    """Platform bucket of each key's first jobs-file row (smallest seq)."""
    return (
        jobs.select(job_key().alias("job_key"), "seq", platform_bucket().alias("platform"))
        .where(F.col("job_key").isNotNull())
        .groupBy("job_key")
        .agg(F.min_by("platform", "seq").alias("platform"))
    )


def pending_enrichment(jobs: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows among the first ``limit`` by seq that have a key and are not yet attempted."""
    w = first_n(jobs.select("seq", "job_id", "external_id", "ats_attempted"), limit)
    return w.select("seq", job_key().alias("job_key"), "ats_attempted").where(
        F.col("job_key").isNotNull() & ~F.coalesce(F.col("ats_attempted"), F.lit(False))
    ).select("seq", "job_key")


def resume_stats(jobs: DataFrame, limit: int | None = None) -> DataFrame:
    w = first_n(jobs.select("seq", "job_id", "external_id", "ats_attempted", "ats_url"), limit)
    agg = w.agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count_if(F.coalesce(F.col("ats_attempted"), F.lit(False))).alias("done_by_flag"),
        F.count(nonempty("ats_url")).alias("done_by_value"),
        F.count_if(job_key().isNull()).alias("keyless"),
    )
    return agg.select(
        "window_rows",
        "done_by_flag",
        (F.col("window_rows") - F.col("done_by_flag")).alias("remaining_by_flag"),
        "done_by_value",
        (F.col("window_rows") - F.col("done_by_value")).alias("remaining_by_value"),
        "keyless",
    )


def duplicate_records(jobs: DataFrame) -> DataFrame:
    """Keys held by two or more rows: count, seqs ascending, whether all ats_url are equal.

    One aggregation pass: the row positions are collected alongside the counts and kept only for
    keys with copies, instead of counting first and joining back to collect them."""
    j = jobs.select(job_key().alias("job_key"), "seq", "ats_url").where(F.col("job_key").isNotNull())
    per_key = j.groupBy("job_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("ats_url").alias("_nn"),
        F.min("ats_url").alias("_lo"),
        F.max("ats_url").alias("_hi"),
        F.sort_array(F.collect_list("seq")).alias("seqs"),
    ).where(F.col("copies") >= 2)
    same = (F.col("_nn") == 0) | ((F.col("_nn") == F.col("copies")) & (F.col("_lo") == F.col("_hi")))
    return per_key.select("job_key", F.col("copies").cast("bigint").alias("copies"), "seqs", same.alias("same_link"))


def enrichment_coverage_by_day(jobs: DataFrame) -> DataFrame:
    j = jobs.select(utc_date(parse_iso_time("scraped_at")).alias("day"), link_url().alias("url"), "ats_attempted")
    agg = j.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("url").alias("with_link"),
        F.count_if(F.coalesce(F.col("ats_attempted"), F.lit(False))).alias("attempted"),
    )
    return agg.withColumn("pct", F.floor(F.col("with_link") * 100 / F.col("rows")).cast("int"))


def run_summary(jobs: DataFrame) -> DataFrame:
    """Totals of the jobs file after a run (one row)."""
    linked = nonempty(ustrip(link_url()))
    plat = ustrip(first_present("ats_platform", F.col("ats.platform")))
    j = jobs.select(
        linked.alias("link"),
        F.when(linked.isNotNull() & plat.isNotNull() & (plat != "") & (plat != "unknown"), plat).alias("plat"),
        F.coalesce(F.col("ats_attempted"), F.lit(False)).alias("att"),
        job_key().isNotNull().alias("has_key"),
    )
    agg = j.agg(
        F.count(F.lit(1)).alias("jobs_total"),
        F.count("link").alias("jobs_with_link"),
        F.array_sort(F.collect_set("plat")).alias("platforms"),
        F.count_if("att").alias("attempted"),
        F.count_if(F.col("has_key") & ~F.col("att")).alias("pending"),
    )
    pct = F.when(F.col("jobs_total") == 0, F.lit(0)).otherwise(
        F.floor(F.col("jobs_with_link") * 100 / F.col("jobs_total"))).cast("int")
    return agg.select("jobs_total", "jobs_with_link", pct.alias("pct"), "platforms", "attempted", "pending")


def clear_enrichment(jobs: DataFrame) -> DataFrame:
    """Jobs-file rows with link fields and the attempted flag removed, and whether any was set."""
    had = (F.col("ats_url").isNotNull() | F.col("ats_platform").isNotNull()
           | F.col("ats_attempted").isNotNull() | F.col("ats").isNotNull())
    return jobs.withColumn("had_any", had).withColumn("ats_url", F.lit(None).cast("string")).withColumn(
        "ats_platform", F.lit(None).cast("string")).withColumn("ats_attempted", F.lit(None).cast("boolean")).withColumn(
        "ats", F.lit(None).cast("struct<url:string,platform:string>"))


def first_n_jobs(jobs: DataFrame, n: int | None = 5) -> DataFrame:
    j = jobs.select("seq", job_key().alias("job_key"), "title")
    return j.orderBy("seq").limit(n) if n is not None else j


def positions(jobs: DataFrame, keep: tuple = ()) -> DataFrame:
    """Outbound position rows (13 fields) with the ``seq`` and the ``keep`` columns of their job."""
    staged = jobs.withColumn("_lines", lines_of(F.coalesce(F.col("title"), F.lit(""))))
    j = staged.withColumn("_p", C.parse_title_legacy_lines("_lines")).drop("_lines")
    return j.select(
        "seq",
        F.col("job_id").alias("source_uid"),
        F.coalesce(nonempty("job_title_parsed"), nonempty(F.col("_p.title")),
                   F.substring(F.col("title"), 1, 255)).alias("title"),
        F.coalesce(nonempty(C.clean_company(F.col("company"))), nonempty(F.col("_p.company")),
                   F.lit("Unknown Company")).alias("company_name"),
        F.coalesce(nonempty("location"), nonempty(F.col("_p.location"))).alias("location"),
        "city",
        "state",
        "country",
        F.when(nonempty("type").isNotNull(), C.employment_mode(F.col("type")))
        .otherwise(F.coalesce(F.col("_p.mode"), F.lit("onsite"))).alias("employment_mode"),
        F.col("_p.position_type").alias("position_type"),
        first_present("ats_url", "board_url").alias("job_url"),
        F.col("company_description").alias("description"),
        F.lit("job_board").alias("source"),
        F.lit("open").alias("status"),
        *keep,
    )


def position_rows(jobs: DataFrame, batch_size: int = 50) -> DataFrame:
    """Outbound position rows with a batch number of ``batch_size`` rows by seq."""
    numbered = number_within(positions(jobs), ["seq"], name="_n")
    return numbered.withColumn("batch", F.floor((F.col("_n") - 1) / F.lit(batch_size)).cast("bigint")).drop("_n")


POSITION_FIELDS = [
    "source_uid", "title", "company_name", "location", "city", "state", "country", "employment_mode",
    "position_type", "job_url", "description", "source", "status",
]


def position_payloads(rows: DataFrame) -> DataFrame:
    """One payload row per batch: the batch's positions as an array of structs in seq order."""
    return rows.groupBy("batch").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("seq", *POSITION_FIELDS))),
            lambda x: F.struct(*[x[c].alias(c) for c in POSITION_FIELDS]),
        ).alias("positions"),
        F.count(F.lit(1)).alias("rows"),
    )


def company_posting_counts(jobs: DataFrame) -> DataFrame:
    """Per cleaned company name (rows without one skipped): jobs-file rows, distinct postings and
    the sorted distinct platform buckets other than 'unknown'. The platform set of a company is
    bounded by the number of platform names, so collecting it stays small for any company size."""
    j = jobs.select(
        nonempty(C.clean_company(F.col("company"))).alias("company"),
        job_key().alias("job_key"),
        platform_bucket().alias("platform"),
    ).where(F.col("company").isNotNull())
    return j.groupBy("company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("job_key").alias("postings"),
        F.array_sort(F.collect_set(F.when(F.col("platform") != "unknown", F.col("platform")))).alias("platforms"),
    )
