"""Jobs around the application history: what to retry, what its queue got wrong, and which board postings
a site's queue should take over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import utc_date
from ..operators import applications as AP
from ..operators import chances
from ..operators.ordered import number_within, seq_bucket
from ..operators.reports import daily_site_metrics
from ..operators.store import OPEN_STATUSES, not_yet_applied
from ..session import run_dir, saved
from ..sources.parts import PartedTable
from ..sources.runs import open_run
from ..sources.tables import SCHEMAS, read_table
from ..sql import reference as R
from .jobs import JOBS_FILE_ROWS_SQL
from .store import DEFAULT_NOW, listing_key, listing_queue


def application_retry_queue(spark: SparkSession, root: str, max_attempts: int = 3) -> DataFrame:
    """Failed applications worth another try, ranked per site by the time of their last failure."""
    return AP.application_retry_queue(read_table(spark, root, "listing_queue"), read_table(spark, root, "application_log"), max_attempts)


def repair_listing_status(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Listings whose status disagrees with the application history. In the queue, listings with a successful
    application become applied; only the parts that hold such listings are rewritten."""
    queue = listing_queue(spark, root, f"{table_dir or run_dir(spark, 'repair_listing_status')}/listing_queue")
    found = saved(AP.status_findings(queue.read(), read_table(spark, root, "application_log")).where("finding is not null"), "status-findings")
    missed = found.where("finding = 'missed_success'")

    def repair(rows: DataFrame) -> DataFrame:
        done = missed.select("id", F.lit(True).alias("_done")).distinct()
        return rows.join(done, "id", "left").withColumn("status", F.when(F.col("_done"), "applied").otherwise(F.col("status"))).drop("_done")

    queue.change(missed, repair)
    return found.select(
        F.col("id").alias("listing_id"), "finding", F.col("status").alias("old_status"), F.lit("applied").alias("new_status"),
        F.col("first.id").alias("application_id"), F.col("first.applied_at").alias("applied_at"))


def queue_board_postings(spark: SparkSession, root: str, now=None, table_dir: str | None = None) -> DataFrame:
    """Board postings whose apply link lies on a career site, added to that site's queue as discovered."""
    now = F.lit(now or DEFAULT_NOW).cast("timestamp")
    table = listing_queue(spark, root, f"{table_dir or run_dir(spark, 'queue_board_postings')}/listing_queue")
    queue = table.read()
    last_id = queue.agg(F.max("id")).first()[0] or 0
    new = AP.board_listings(read_table(spark, root, "job_records"), read_table(spark, root, "career_sites"), queue)
    rows = number_within(new, ["seq"], name="_n").select(
        (F.lit(last_id) + F.col("_n")).alias("id"), "job_site_id", "external_job_id", "job_title", "job_url",
        F.lit("discovered").alias("status"), F.lit(0).alias("attempts"), F.lit(None).cast("string").alias("last_error"),
        now.alias("created_at"), now.alias("updated_at"))
    table.add(rows)
    return table.read().where(F.col("id") > last_id).select("job_site_id", "external_job_id", "job_title", "job_url")


def propose_career_sites(spark: SparkSession, root: str) -> DataFrame:
    """Employers' own career hosts that apply links lead to but no career site covers, as candidates for new sites."""
    return AP.new_career_hosts(read_table(spark, root, "job_records"), read_table(spark, root, "career_sites"))


def settle_application_run(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Listings with application results, after the results took effect in the queue.

    Each result counts once, in the run that first sees it. A run writes, each once: its ``results`` with their
    listings, the parts of the ``listing_queue`` that they touch, successes for the ``history``, the ``metrics``
    of the days concerned, and results ``without_listing``. A run that stopped goes on with what is open."""
    run = open_run(spark, state_dir or run_dir(spark, "settle_application_run"))
    apps, listings = read_table(spark, root, "application_log"), read_table(spark, root, "listing_queue")
    queue = PartedTable(spark, f"{run.folder}/listing_queue", SCHEMAS["listing_queue"] + ", results BIGINT, settled_run BIGINT", listing_key)
    queue.create(listings.withColumns({"results": F.lit(0).cast("bigint"), "settled_run": F.lit(None).cast("bigint")}))

    def write_results(path: str) -> None:
        known = run.earlier("results")
        new = apps.join(spark.read.parquet(*known).select("id"), "id", "left_anti").select(apps.columns) if known else apps
        AP.results_with_listing(new, queue.read()).write.parquet(path)

    results = spark.read.parquet(run.output("results", write_results))
    folded = saved(AP.folded_results(results), "settled-results")
    # the queue changes as a whole, so after a stop either all of these listings carry the run's id or none does
    waiting = queue.read().where(~F.col("settled_run").eqNullSafe(F.lit(run.run_id))).join(
        folded.select(F.col("listing_id").alias("id")), "id", "left_semi")
    queue.change(waiting, lambda rows: AP.settled_listings(rows, folded, run.run_id))

    history = results.where("status = 'success'").select(
        "id", "job_site_id", F.col("listing_id").alias("job_listing_id"), "job_title", "job_url", "status", "applied_at")
    run.output("history", lambda path: history.write.parquet(path))
    days = results.select(utc_date("applied_at").alias("_day")).distinct()
    metrics = daily_site_metrics(listings.join(days, utc_date("created_at") == F.col("_day"), "left_semi"),
                                 apps.join(days, utc_date("applied_at") == F.col("_day"), "left_semi"))
    run.output("metrics", lambda path: metrics.repartition("run_date").write.partitionBy("run_date").parquet(path))
    run.output("without_listing", lambda path: results.where("listing_id is null").write.parquet(path))
    run.finish(results.agg(F.count(F.lit(1)).alias("application_results"), F.count_if(F.col("status") == "success").alias("successes"),
                           F.count_if(F.col("listing_id").isNull()).alias("without_listing")))
    return queue.read().where("results > 0").select(
        F.col("id").alias("listing_id"), "status", "attempts", "last_error", "updated_at", "results")


def rank_open_listings(spark: SparkSession, root: str) -> DataFrame:
    """Open listings without a successful application, ranked per site by their learned chance of success.

    Every row also tells how good such a model is: its error on the last 30 days of applications, learned from
    those before, and the error of always giving the overall share."""
    apps = read_table(spark, root, "application_log")
    results = chances.outcomes(apps)
    waiting = not_yet_applied(read_table(spark, root, "listing_queue").where(F.col("status").isin(OPEN_STATUSES)), apps)
    judged = chances.with_chance(waiting.select("id", "job_site_id", "job_title"), *chances.learn(results))
    falling = judged.withColumn("_falling", -F.col("success_chance"))
    ranked = number_within(falling, ["_falling", "id"], group_cols=["job_site_id"],
                           bucket=F.struct("_falling", seq_bucket("id")), name="rank")
    model_error, base_error = chances.held_out_errors(results)
    return ranked.select(F.col("id").alias("listing_id"), "job_site_id", "success_chance", F.col("rank").cast("int").alias("rank"),
                         F.lit(model_error).cast("double").alias("model_error"), F.lit(base_error).cast("double").alias("base_error"))


# DuckDB reference for settle_application_run: results are numbered per listing, up to the first success
SETTLED_LISTINGS_SQL = """
WITH u AS (SELECT job_url, min(id) AS id FROM listing_queue WHERE job_url IS NOT NULL GROUP BY 1),
r AS (SELECT coalesce(q.id, u.id) AS listing_id, a.* FROM application_log a LEFT JOIN (SELECT DISTINCT id FROM listing_queue) q ON q.id = a.job_listing_id
      LEFT JOIN u ON u.job_url = a.job_url WHERE a.status IN ('success', 'failed', 'dry_run')),
o AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY applied_at, id) AS i FROM r WHERE listing_id IS NOT NULL),
f AS (SELECT listing_id, count(*) AS n, max(applied_at) AS latest, bool_or(status = 'success') AS won, arg_max(status, i) AS last_status,
             arg_max(CASE WHEN status = 'dry_run' THEN '' ELSE error_message END, i)
                 FILTER (WHERE status = 'dry_run' OR (status = 'failed' AND error_message IS NOT NULL)) AS note FROM o GROUP BY 1)
SELECT l.id AS listing_id,
       CASE WHEN l.status IN ('applied', 'blacklisted') THEN l.status WHEN won THEN 'applied' ELSE last_status END AS status,
       (coalesce(attempts, 0) + n)::INT AS attempts,
       CASE WHEN l.status IN ('applied', 'blacklisted') THEN last_error WHEN won THEN '' ELSE coalesce(note, last_error) END AS last_error,
       latest AS updated_at, n AS results
FROM f JOIN listing_queue l ON l.id = f.listing_id
"""

# DuckDB reference for propose_career_sites
UNCOVERED_HOSTS_SQL = f"""
WITH f AS ({JOBS_FILE_ROWS_SQL}),
l AS (SELECT DISTINCT f.job_id, nullif({R.clean_company('j.company')}, '') AS company, {R.strip('f.ats_url')} AS link
      FROM f JOIN job_records j ON j.seq = f.seq),
h AS (SELECT *, regexp_replace(lower(regexp_extract(link, '://([^/?#:]*)', 1)), '^www\\.', '') AS host
      FROM l WHERE {R.reject_reason('link')} IS NULL AND {R.platform('link')} IS NULL),
s AS (SELECT lower({R.strip('domain')}) AS domain FROM career_sites WHERE {R.strip('domain')} <> ''),
u AS (SELECT DISTINCT host FROM h WHERE host <> '' AND NOT EXISTS (SELECT 1 FROM s WHERE host = domain OR ends_with(host, '.' || domain))),
r AS (SELECT a.host, arg_min(b.host, length(b.host)) AS domain FROM u a JOIN u b ON a.host = b.host OR ends_with(a.host, '.' || b.host) GROUP BY 1),
d AS (SELECT domain, job_id, company, link FROM h JOIN r USING (host)),
c AS (SELECT domain, company, count(DISTINCT job_id) AS n FROM d WHERE company IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT domain, company FROM c QUALIFY row_number() OVER (PARTITION BY domain ORDER BY n DESC, company) = 1)
SELECT d.domain, any_value(m.company) AS company_name, count(DISTINCT job_id) AS postings, count(DISTINCT link) AS links
FROM d LEFT JOIN m ON m.domain = d.domain GROUP BY 1
"""
