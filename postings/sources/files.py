"""File formats of the engine: the jobs file (flat JSON rows or the older wrapped document), the
by-platform output, per-site tracker CSVs, the JSON-lines run log and plain id lists.

Readers always pass an explicit schema; writers go through Spark's commit protocol, so a folder is
either completely written or not visible as committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import versions

# One job as written to the jobs file (flat shape, with the older nested link as a struct); the
# misspelt keys job_tittle and comapany are legacy names of job_title_parsed and company.
JOB_FIELDS = [
    ("job_id", "STRING"), ("external_id", "STRING"), ("title", "STRING"), ("url", "STRING"),
    ("job_posting_url", "STRING"), ("board_url", "STRING"), ("ats_url", "STRING"),
    ("ats_platform", "STRING"), ("ats_attempted", "BOOLEAN"), ("source_keywords", "ARRAY<STRING>"),
    ("scraped_at", "STRING"), ("job_tittle", "STRING"), ("job_title_parsed", "STRING"), ("location", "STRING"),
    ("comapany", "STRING"), ("company", "STRING"), ("type", "STRING"), ("city", "STRING"), ("state", "STRING"),
    ("country", "STRING"), ("company_description", "STRING"), ("ats", "STRUCT<url: STRING, platform: STRING>"),
    ("seq", "BIGINT"),
]
JOB_JSON_SCHEMA = ", ".join(f"{n} {t}" for n, t in JOB_FIELDS)
WRAPPED_JOBS_SCHEMA = ("source STRING, step INT, updated STRING, count INT, jobs ARRAY<STRUCT<"
                       + ", ".join(f"{n}: {t}" for n, t in JOB_FIELDS) + ">>")

TRACKER_COLUMNS = [
    "external_id", "job_title", "job_url", "location", "job_type", "salary", "description", "requirements",
    "posted_date", "company", "industry", "status", "attempts", "last_error", "discovered_at", "updated_at",
]
TRACKER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRACKER_COLUMNS])

RUN_LOG_SCHEMA = (
    "run_id BIGINT, timestamp STRING, duration_sec BIGINT, results MAP<STRING, STRING>, jobs_total INT, "
    "jobs_with_ats INT, platforms ARRAY<STRING>"
)


def read_jobs_json(spark: SparkSession, path: str) -> DataFrame:
    """Jobs file rows from JSON: one job object per line, or wrapped documents ``{..., jobs: [...]}``
    (multi-line). Misspelt legacy keys are mapped to their column names."""
    flat = spark.read.schema(JOB_JSON_SCHEMA).json(path)
    return flat.select(
        "seq", "job_id", "external_id", "title",
        F.coalesce("board_url", "url", "job_posting_url").alias("board_url"),
        F.coalesce("job_title_parsed", "job_tittle").alias("job_title_parsed"),
        "location", F.coalesce("company", "comapany").alias("company"), "type", "city", "state", "country",
        "company_description", "source_keywords", "scraped_at", "ats_url", "ats_platform", "ats_attempted", "ats",
    )


def read_wrapped_jobs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(jobs, meta) from wrapped jobs documents; each document is one multi-line JSON object."""
    doc = spark.read.schema(WRAPPED_JOBS_SCHEMA).option("multiLine", True).json(path)
    meta = doc.select("source", "step", "updated", "count")
    jobs = doc.select(F.posexplode("jobs").alias("_i", "j")).select("j.*")
    return jobs, meta


def write_jobs_json(df: DataFrame, path: str) -> None:
    """Write jobs-file rows as JSON lines into a new folder (whole output committed at once)."""
    df.write.mode("errorifexists").json(path)


FLAT_JOBS_SCHEMA = (
    "seq BIGINT, job_id STRING, title STRING, url STRING, ats_url STRING, ats_platform STRING, ats_attempted BOOLEAN, "
    "source_keywords ARRAY<STRING>, scraped_at STRING, job_title_parsed STRING, location STRING, company STRING, "
    "type STRING, city STRING, state STRING, country STRING, company_description STRING, job_count BIGINT, updated_at TIMESTAMP"
)
# microseconds, which the JSON writer's own default cuts off
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def replace_jobs_file(jobs: DataFrame, path: str, updated_at) -> None:
    """Write flat jobs as the next version of the jobs file at ``path``, each row with the file's job count
    and update time. Readers see the earlier version until this one is complete."""
    count = jobs.count()
    if count:
        stamped = jobs.withColumns({"job_count": F.lit(count).cast("bigint"), "updated_at": F.lit(updated_at).cast("timestamp")})
        versions.write_version(stamped, path, "json", options={"timestampFormat": JSON_TIME})


def read_jobs_file(spark: SparkSession, path: str) -> DataFrame:
    """The current jobs file; no rows where none was written yet."""
    current = versions.read_current(spark, path, FLAT_JOBS_SCHEMA, "json", options={"timestampFormat": JSON_TIME})
    return spark.createDataFrame([], FLAT_JOBS_SCHEMA) if current is None else current


def write_by_platform(df: DataFrame, path: str) -> None:
    """Grouped output: one folder per platform (``platform=<name>``), rows in seq order inside.

    Rows are range-partitioned by (platform, seq): a platform holding a large share of all jobs is
    split into several contiguous seq ranges written by different tasks (part files in name order
    keep seq order), instead of one task writing the whole platform."""
    df.repartitionByRange("platform", "seq").sortWithinPartitions("platform", "seq").write.mode("errorifexists") \
        .partitionBy("platform").parquet(path)


def to_tracker_rows(listings: DataFrame, keep: tuple = ()) -> DataFrame:
    """Listing rows as the 16 all-string tracker columns plus ``site`` (and the ``keep`` columns)."""
    def ts(c):
        # rendered as UTC wall-clock time whatever the session time zone
        utc = F.to_utc_timestamp(F.col(c), F.current_timezone())
        full = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return F.when(F.unix_micros(F.col(c)) % 1_000_000 == 0, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(full)

    empty = F.lit("")
    vals = {
        "external_id": F.col("external_job_id"), "job_title": F.col("job_title"), "job_url": F.col("job_url"),
        "location": empty, "job_type": empty, "salary": empty, "description": empty, "requirements": empty,
        "posted_date": empty, "company": empty, "industry": empty, "status": F.col("status"),
        "attempts": F.col("attempts").cast("string"), "last_error": F.col("last_error"),
        "discovered_at": ts("created_at"), "updated_at": ts("updated_at"),
    }
    return listings.select(F.col("job_site_id").alias("site"),
                           *[F.coalesce(vals[c], empty).alias(c) for c in TRACKER_COLUMNS], *keep)


def write_tracker(listings: DataFrame, path: str, split_large_sites: bool = False) -> None:
    """One header CSV per site under ``site=<id>``, rows in listing-id order.

    A tracker file per site means one writing task per site. With ``split_large_sites`` rows are
    range-partitioned by (site, id) instead, so a site holding a large share of the queue is
    written by several tasks as consecutive part files of its folder."""
    rows = to_tracker_rows(listings, keep=("id",))
    if split_large_sites:
        rows = rows.repartitionByRange("site", "id")
    else:
        rows = rows.repartition("site")
    rows = rows.sortWithinPartitions("site", "id").drop("id")
    (rows.write.mode("errorifexists").partitionBy("site").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", "").csv(path))


def read_tracker(spark: SparkSession, path: str) -> DataFrame:
    """All site CSVs back as strings (empty fields read as empty strings), with ``site``."""
    schema = T.StructType(TRACKER_SCHEMA.fields + [T.StructField("site", T.IntegerType())])
    df = (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.select("site", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TRACKER_COLUMNS])


def append_run_log(df: DataFrame, path: str) -> None:
    """Append run summaries as JSON lines; earlier lines are never rewritten."""
    df.write.mode("append").json(path)


def read_run_log(spark: SparkSession, path: str, schema: str = RUN_LOG_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_ids(df: DataFrame, path: str, id_col: str = "id", order_col: str = "line") -> None:
    """Ids as plain text, one per line in ``order_col`` order, nulls dropped."""
    (df.where(F.col(id_col).isNotNull()).repartitionByRange(order_col).sortWithinPartitions(order_col)
     .select(F.col(id_col).cast("string").alias("value")).write.mode("errorifexists").text(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written id file in file order: (line, id). Part files are read in name order and
    numbered with their offsets, so no single task sees all lines."""
    from ..operators.ordered import number_within
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_f"), F.input_file_block_start().alias("_b"),
        F.monotonically_increasing_id().alias("_m"), F.col("value").alias("id"))
    out = number_within(raw, ["_f", "_b", "_m"], bucket=F.struct("_f", "_b"), name="line")
    return out.select("line", "id")
