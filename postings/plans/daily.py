"""The daily jobs: new search cards and detail pages become positions that are ready for delivery, and
changes of positions become a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import utc_date
from ..operators import changes as CH
from ..operators import hits as H
from ..operators import jobs as J
from ..operators import pages as P
from ..session import run_dir
from ..sources.runs import open_run
from ..sources.tables import read_table
from ..sql import reference as R
from .hits import INGESTED_JOBS_SQL
from .jobs import POSITION_ROWS_SQL
from .pages import RESOLVED_LINKS_SQL

DELIVERED = ["source_uid", "platform", "title", "company_name", "location", "city", "state", "country",
             "employment_mode", "position_type", "job_url", "description"]


def board_jobs(postings: DataFrame, *keep: str) -> DataFrame:
    """Ingested postings in the columns of the jobs file, with the ``keep`` columns."""
    return postings.select(
        F.col("first_seq").alias("seq"), F.col("job_key").alias("job_id"), "title", F.col("title_parsed").alias("job_title_parsed"),
        "company", "location", "city", "state", "country", F.col("work_type").alias("type"),
        F.col("description").alias("company_description"), "ats_url", F.col("url").alias("board_url"), *keep)


def daily_board_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One position per posting found by any search, with the apply link of its detail pages.

    Written in this order, each once per run: the jobs table with its links (``jobs``), the positions by
    platform (``by_platform``), the positions that no earlier run had (``positions``) and a line in the run
    log. A run that stopped goes on with what is open, from the jobs table it wrote; a later run over the
    same tables adds no position."""
    run = open_run(spark, state_dir or run_dir(spark, "daily_board_refresh"))

    def write_jobs(path: str) -> None:
        links = P.links_per_job(P.resolve_apply_url(read_table(spark, root, "job_pages").where("job_id is not null")))
        jobs = H.ingest_search_hits(read_table(spark, root, "search_hits")).join(links, "job_key", "left")
        jobs.withColumns({"ats_url": F.col("best.url"), "ats_platform": F.col("best.platform")}).drop("best").write.parquet(path)

    jobs = spark.read.parquet(run.output("jobs", write_jobs))
    # dealt out by platform before the cards' text is parsed: to find the ranges, Spark reads its input twice
    bucketed = jobs.withColumn("platform", F.coalesce("ats_platform", F.lit("unknown")))
    rows = J.positions(board_jobs(bucketed, "platform").repartitionByRange("platform", "seq"), keep=("platform",))
    by_platform = run.output("by_platform", lambda path: rows.sortWithinPartitions("platform", "seq").write.partitionBy("platform").parquet(path))
    # partition values are read back by their own type, since a platform's name may look like a number
    delivered = spark.read.schema(rows.schema).parquet(by_platform)

    def write_new(path: str) -> None:
        known = run.earlier("positions")
        new = delivered.join(spark.read.parquet(*known).select("source_uid"), "source_uid", "left_anti") if known else delivered
        new.write.parquet(path)

    new = spark.read.parquet(run.output("positions", write_new))
    summary = J.run_summary(jobs.select("job_id", "external_id", "ats_url", "ats_platform", F.lit(True).alias("ats_attempted"),
                                        F.lit(None).cast("struct<url:string,platform:string>").alias("ats")))
    run.finish(summary.select("jobs_total", F.col("jobs_with_link").alias("jobs_with_ats"), "platforms", F.create_map(
        *[F.lit(x) for step in ("jobs", "by_platform", "positions") for x in (step, "success")]).alias("results"),
        F.lit(new.count()).alias("new_positions")))
    return delivered.select(DELIVERED)


FEED_SCHEMA = ("job_key STRING, day DATE, change STRING, changed_fields ARRAY<STRING>, title STRING, company_name STRING, "
               "location STRING, employment_mode STRING, position_type STRING, description STRING")
FEED_FIELDS = ["title", "company_name", "location", "employment_mode", "position_type", "description"]


def position_change_feed(spark: SparkSession, root: str, before=None, state_dir: str | None = None) -> DataFrame:
    """New and changed positions, one delivery (``day=<date>``) per UTC day on which their cards arrived.

    A posting's fields are those of its last card of the day; a day on which they stay the same gives no row.
    With a ``state_dir`` that holds earlier deliveries, only cards of later days are read, and compared with
    what was delivered last. A delivered day is closed, so pass the current date as ``before`` while its cards
    still arrive."""
    run = open_run(spark, state_dir or run_dir(spark, "position_change_feed"))

    def feed(paths: list[str]) -> DataFrame:
        rows = spark.read.schema(FEED_SCHEMA).option("basePath", f"{run.folder}/feed").parquet(*paths)
        return rows.select("job_key", "day", "change", "changed_fields", *FEED_FIELDS)

    earlier = run.earlier("feed")

    def write_days(path: str) -> None:
        cards = read_table(spark, root, "search_hits")
        known = feed(earlier) if earlier else None
        closed = known.agg(F.max("day")).first()[0] if known else None
        if closed is not None:
            cards = cards.where(utc_date("ingested_at") > F.lit(closed))
        if before is not None:
            cards = cards.where(utc_date("ingested_at") < F.lit(before).cast("date"))
        daily = H.with_card_fields(H.last_cards_by_day(cards)).withColumn("ats_url", F.lit(None).cast("string"))
        fields = J.positions(board_jobs(daily, "day"), keep=("day",)).withColumnRenamed("source_uid", "job_key")
        changes = CH.changed_rows(fields, known, "job_key", "day", FEED_FIELDS)
        changes.hint("rebalance", "day").write.partitionBy("day").parquet(path)

    new = run.output("feed", write_days)
    run.finish(feed([new]).agg(F.count_if(F.col("change") == "new").alias("new_positions"),
                               F.count_if(F.col("change") == "changed").alias("changed_positions")))
    return feed([*earlier, new])


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

# the position rules apply to the ingested postings in place of the jobs file
REFRESHED_POSITIONS_SQL = f"""
WITH found AS ({INGESTED_JOBS_SQL}),
links AS ({RESOLVED_LINKS_SQL}),
best AS (SELECT l.job_id AS job_key, arg_min(struct_pack(url := l.url, platform := l.platform),
                                             (l.layer, -epoch_us(p.fetched_at), l.url)) AS b
         FROM links l JOIN job_pages p ON p.page_id = l.page_id WHERE l.url IS NOT NULL AND l.job_id IS NOT NULL GROUP BY 1),
job_records AS (SELECT f.first_seq AS seq, f.job_key AS job_id, title, title_parsed AS job_title_parsed, company, location, city,
                       state, country, work_type AS type, description AS company_description, best.b.url AS ats_url, f.url AS board_url
                FROM found f LEFT JOIN best ON best.job_key = f.job_key),
positions AS ({POSITION_ROWS_SQL})
SELECT source_uid, coalesce({R.platform('best.b.url')}, 'unknown') AS platform, title, company_name, location, city, state,
       country, employment_mode, position_type, job_url, description
FROM positions LEFT JOIN best ON best.job_key = source_uid
"""

# each posting and day becomes a posting of its own, named by both, and is then compared with the day before
_DAY = "strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%d')"
POSITION_CHANGES_SQL = f"""
WITH keyed AS (SELECT DISTINCT seq, {R.key()} AS k, {_DAY} AS day, keyword, href, card_text, scraped_at FROM search_hits WHERE {R.key()} IS NOT NULL),
day_cards AS (SELECT seq, k || '|' || day AS job_id, NULL::VARCHAR AS external_id, keyword, href, card_text, scraped_at
              FROM keyed QUALIFY row_number() OVER (PARTITION BY k, day ORDER BY seq DESC) = 1),
found AS ({INGESTED_JOBS_SQL.replace('search_hits', 'day_cards')}),
job_records AS (SELECT first_seq AS seq, job_key AS job_id, title, title_parsed AS job_title_parsed, company, location, city,
                       state, country, work_type AS type, description AS company_description, NULL::VARCHAR AS ats_url, url AS board_url
                FROM found),
positions AS ({POSITION_ROWS_SQL}),
p AS (SELECT source_uid[:-12] AS job_key, source_uid[-10:]::DATE AS day,
             CASE WHEN title = 'Job ' || source_uid THEN title[:-12] ELSE title END AS title,
             company_name, location, employment_mode, position_type, description FROM positions),
w AS (SELECT *, lag(p) OVER (PARTITION BY job_key ORDER BY day) AS b FROM p),
c AS (SELECT *, [f.name FOR f IN [
          {{'name': 'company_name', 'differs': company_name IS DISTINCT FROM b.company_name}},
          {{'name': 'description', 'differs': description IS DISTINCT FROM b.description}},
          {{'name': 'employment_mode', 'differs': employment_mode IS DISTINCT FROM b.employment_mode}},
          {{'name': 'location', 'differs': location IS DISTINCT FROM b.location}},
          {{'name': 'position_type', 'differs': position_type IS DISTINCT FROM b.position_type}},
          {{'name': 'title', 'differs': title IS DISTINCT FROM b.title}}] IF f.differs] AS fields FROM w)
SELECT job_key, day, CASE WHEN b IS NULL THEN 'new' ELSE 'changed' END AS change, CASE WHEN b IS NULL THEN [] ELSE fields END AS changed_fields,
       title, company_name, location, employment_mode, position_type, description
FROM c WHERE b IS NULL OR len(fields) > 0
"""
