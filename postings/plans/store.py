"""Jobs over the site / listing / application store: lookups, state changes written as new table
versions, caps, the application run plan, tracker export and the run log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.strings import ustrip
from ..operators import quality as Q
from ..operators import store as ST
from ..session import run_dir, saved
from ..sources import files, versions
from ..sources.parts import PartedTable
from ..sources.tables import SCHEMAS, read_table
from ..sql import reference as R

# Fixed run time used when the caller gives none, so reruns over the same input are identical.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def _t(spark, root, name):
    return read_table(spark, root, name)


def active_sites(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Active career sites, optionally narrowed by a case-insensitive company-name substring."""
    return ST.active_sites(_t(spark, root, "career_sites"), name)


def listings_by_status(spark: SparkSession, root: str, status: str | None = "failed") -> DataFrame:
    """Listings with the given status (failed by default), or all listings when ``status`` is None."""
    return ST.listings_by_status(_t(spark, root, "listing_queue"), status)


def sites_with_platform(spark: SparkSession, root: str) -> DataFrame:
    """Each career site with its platform name and headless flag, missing platforms kept."""
    return ST.sites_with_platform(_t(spark, root, "career_sites"), _t(spark, root, "ats_platforms"))


def site_selector_map(spark: SparkSession, root: str) -> DataFrame:
    """Per site, a map from selector type to configuration; a later row replaces an earlier one."""
    return ST.site_selector_map(_t(spark, root, "career_sites"), _t(spark, root, "site_selectors"))


def not_yet_applied(spark: SparkSession, root: str) -> DataFrame:
    """Listings without a successful application, matched by listing id or by URL."""
    return ST.not_yet_applied(_t(spark, root, "listing_queue"), _t(spark, root, "application_log")).select(
        "id", "job_site_id", "external_job_id", "status")


def applications_with_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every application with the listing of the same job URL, at most one."""
    return ST.applications_with_listing(_t(spark, root, "application_log"), _t(spark, root, "listing_queue"))


def record_applications(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    """Successful applications linked to listings by URL, appended to the application history. An
    application that the history already has is not added again."""
    rows = ST.record_applications(_t(spark, root, "application_log"), _t(spark, root, "listing_queue"))
    path = f"{history_dir or run_dir(spark, 'record_applications')}/applications"
    rows.limit(0).write.mode("append").parquet(path)  # so that a new history can be read
    known = spark.read.schema(rows.schema).parquet(path).select("id")
    rows.join(known, "id", "left_anti").select(rows.columns).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _max_id(df: DataFrame) -> int | None:
    return df.agg(F.max("id")).first()[0]


def listing_key() -> Column:
    """What decides a listing's part of the queue: its site and stripped external id."""
    return F.struct(F.coalesce("job_site_id", F.lit(-1)), F.coalesce(ustrip("external_job_id"), F.lit("")))


def listing_queue(spark: SparkSession, root: str, table_dir: str) -> PartedTable:
    """The queue kept in ``table_dir``, filled from the given listing_queue table at first."""
    queue = PartedTable(spark, table_dir, SCHEMAS["listing_queue"], listing_key)
    queue.create(_t(spark, root, "listing_queue"))
    return queue


def discover_listings(spark: SparkSession, root: str, site_id: int = 1, now=None,
                      table_dir: str | None = None) -> DataFrame:
    """Add unseen postings of the hits to the listing queue; returns the whole queue.

    The queue is the one in ``table_dir`` when that holds one, otherwise the given listing_queue table. Only
    the new listings are written."""
    queue = listing_queue(spark, root, table_dir or f"{run_dir(spark, 'discover_listings')}/listing_queue")
    current = queue.read()
    queue.add(ST.discover_listings(current, _t(spark, root, "search_hits"), site_id, now or DEFAULT_NOW, _max_id(current)))
    return queue.read()


TRACKER_STATE = f"job_site_id INT, external_job_id STRING, listing STRUCT<{SCHEMAS['listing_queue']}>, update_id BIGINT, unmatched BOOLEAN"


def apply_tracker_updates(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Fold tracker updates into the listings; returns listing rows plus unmatched updates.

    With a ``table_dir`` that holds an earlier run, its listings are the starting point and only updates it
    hasn't seen are applied; parts of the queue without such updates aren't rewritten. ``state`` holds the
    listings and the ids of the updates in them side by side, so both change together."""
    updates = _t(spark, root, "status_updates")
    state = PartedTable(spark, f"{table_dir or run_dir(spark, 'apply_tracker_updates')}/state", TRACKER_STATE, listing_key)
    key = ["job_site_id", "external_job_id"]
    fields = [c.split()[0] for c in SCHEMAS["listing_queue"].split(", ")]

    def as_state(listings: DataFrame) -> DataFrame:
        return listings.select(*key, F.struct(*fields).alias("listing"), F.lit(None).cast("bigint").alias("update_id"),
                               F.lit(None).cast("boolean").alias("unmatched"))

    state.create(as_state(_t(spark, root, "listing_queue")))
    seen = state.read().where("update_id is not null").select("update_id")
    unseen = saved(updates.join(seen, "update_id", "left_anti").select(updates.columns), "unseen-updates")

    def apply(rows: DataFrame) -> DataFrame:
        new_version, unmatched = ST.apply_status_updates(rows.where("listing is not null").select("listing.*"), unseen)
        missed = unmatched.select(F.col("update_id").alias("_missed")).distinct()
        marks = unseen.where("update_id is not null").dropDuplicates(["update_id"]).join(
            missed, F.col("update_id") == F.col("_missed"), "left").select(
            *key, F.lit(None).cast(rows.schema["listing"].dataType).alias("listing"), "update_id", F.col("_missed").isNotNull().alias("unmatched"))
        return as_state(new_version).unionByName(marks).unionByName(rows.where("update_id is not null"))

    state.change(unseen, apply)
    missed = state.read().where("unmatched").select("update_id")
    return ST.tracker_update_report(state.read().where("listing is not null").select("listing.*"),
                                    updates.join(missed, "update_id", "left_semi"))


def render_url_templates(spark: SparkSession, root: str, keyword: str = "data engineer",
                         location: str = "Remote") -> DataFrame:
    """Each site's search and apply URL templates filled per listing."""
    return ST.render_url_templates(_t(spark, root, "career_sites"), _t(spark, root, "listing_queue"), keyword, location)


def external_id_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Staffing-style requisition ids found in listing text, else the listing's own id."""
    return ST.listing_ext_ids(_t(spark, root, "listing_queue"))


def cap_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per application: its rank within its site's UTC day and whether the site's run cap allows it."""
    return ST.cap_per_run(_t(spark, root, "application_log"), _t(spark, root, "career_sites"))


def engine_run_plan(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """One application run's plan: open, not yet applied listings of active sites, capped per site."""
    return ST.engine_run_plan(_t(spark, root, "career_sites"), _t(spark, root, "ats_platforms"),
                              _t(spark, root, "site_selectors"), _t(spark, root, "listing_queue"),
                              _t(spark, root, "application_log"), name)


def seed_platforms(spark: SparkSession, root: str, now=None, table_dir: str | None = None) -> DataFrame:
    """Add the built-in platform names missing from the platform table; writes the new version."""
    now = now or DEFAULT_NOW
    tdir = table_dir or f"{run_dir(spark, 'seed_platforms')}/ats_platforms"
    current = versions.read_current(spark, tdir, SCHEMAS["ats_platforms"])
    if current is None:
        current = _t(spark, root, "ats_platforms")
    new = ST.seed_platforms(current, rules.platform_names(), now, _max_id(current))
    versions.write_version(current.unionByName(new), tdir)
    return versions.read_current(spark, tdir, SCHEMAS["ats_platforms"])


def load_store_tables(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Load the store's tables under their constraints: accepted rows become the store tables, rejected ones
    go to a quarantine with the constraint they break. One row per row of the five tables."""
    out = store_dir or run_dir(spark, "load_store_tables")
    accepted, report = {}, []
    for name in Q.LOAD_ORDER:
        checked = saved(Q.load_reasons(name, _t(spark, root, name), accepted), f"load_{name}")
        versions.write_version(checked.where("reason is null").drop("reason"), f"{out}/store/{name}")
        versions.write_version(checked.where("reason is not null"), f"{out}/quarantine/{name}")
        accepted[name] = versions.read_current(spark, f"{out}/store/{name}", SCHEMAS[name])
        report.append(checked.select(F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("row_id"),
                                     F.col("reason").isNull().alias("accepted"), "reason"))
    return reduce(DataFrame.unionByName, report)


def stale_listings(spark: SparkSession, root: str, days: int = 14, as_of=None) -> DataFrame:
    """Open listings per site and how many have not moved for ``days`` days.

    ``as_of`` defaults to the queue's latest update (one scalar read from the data), so the report
    over a given queue is the same whenever it runs."""
    queue = _t(spark, root, "listing_queue")
    if as_of is None:
        as_of = queue.agg(F.max("updated_at")).first()[0]
    return ST.stale_listings(queue, as_of, days)


def cross_site_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Job URLs listed by more than one career site."""
    return ST.cross_site_duplicates(_t(spark, root, "listing_queue"))


def tracker_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Listing queue exported as one header CSV per site, read back with an explicit schema."""
    path = f"{out_dir or run_dir(spark, 'tracker_csv_export')}/tracker"
    files.write_tracker(_t(spark, root, "listing_queue"), path)
    return files.read_tracker(spark, path)


def read_run_log(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Run summaries appended to a JSON-lines log, then read back typed, one row per run."""
    log = _t(spark, root, "run_log")
    path = f"{log_dir or run_dir(spark, 'read_run_log')}/run_log"
    files.append_run_log(log.withColumnRenamed("run_ts", "timestamp"), path)
    back = files.read_run_log(spark, path)
    started = F.try_to_timestamp(F.col("timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return back.select(
        "run_id", started.alias("started_at"), "duration_sec",
        *[F.col("results").getItem(f"step{i}").alias(f"step{i}") for i in range(1, 5)],
        "jobs_total", "jobs_with_ats", "platforms",
    )


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each logged run's duration as minutes and seconds, its link share and failed steps."""
    log = _t(spark, root, "run_log")
    d = F.col("duration_sec")
    text = F.when(d >= 60, F.concat(F.floor(d / 60).cast("string"), F.lit("m "), F.pmod(d, F.lit(60)).cast("string"), F.lit("s"))) \
        .otherwise(F.concat(d.cast("string"), F.lit("s")))
    pct = F.when(F.col("jobs_total") == 0, F.lit(0)).otherwise(F.floor(F.col("jobs_with_ats") * 100 / F.col("jobs_total")))
    failed = F.size(F.filter(F.map_values("results"), lambda v: v == "failed"))
    return log.select("run_id", text.alias("duration_text"), pct.cast("int").alias("pct_with_link"),
                      failed.cast("int").alias("steps_failed"))


# ---- reference SQL (DuckDB) for the jobs above -------------------------------------------------

ACTIVE_SITES_SQL = """
SELECT id, company_name, domain, ats_platform_id, max_applications_per_run FROM career_sites WHERE is_active
"""

FAILED_LISTINGS_SQL = "SELECT id, job_site_id, external_job_id, status, attempts FROM listing_queue WHERE status = 'failed'"

SITE_PLATFORMS_SQL = """
SELECT s.id AS site_id, s.company_name, p.name AS platform_name, p.class_handler, p.is_headless_required
FROM career_sites s LEFT JOIN ats_platforms p ON p.id = s.ats_platform_id
"""

SITE_SELECTOR_MAPS_SQL = """
WITH l AS (SELECT job_site_id, type, arg_max(config_json, id) AS cfg FROM site_selectors
           WHERE job_site_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT job_site_id, map_from_entries(list({'k': type, 'v': cfg})) AS selectors FROM l GROUP BY 1)
SELECT s.id AS site_id, coalesce(m.selectors, MAP {}::MAP(VARCHAR, VARCHAR)) AS selectors
FROM career_sites s LEFT JOIN m ON m.job_site_id = s.id
"""

UNAPPLIED_LISTINGS_SQL = """
SELECT id, job_site_id, external_job_id, status FROM listing_queue l
WHERE NOT EXISTS (SELECT 1 FROM application_log a WHERE a.status = 'success' AND a.job_listing_id = l.id)
  AND NOT EXISTS (SELECT 1 FROM application_log a WHERE a.status = 'success' AND a.job_url = l.job_url)
"""

APPLICATION_LISTINGS_SQL = """
WITH u AS (SELECT job_url, min(id) AS listing_id, arg_min_null(status, id) AS listing_status, count(*) AS n
           FROM listing_queue WHERE job_url IS NOT NULL GROUP BY 1)
SELECT a.id, u.listing_id, u.listing_status, coalesce(u.n, 0) AS listings_with_url
FROM application_log a LEFT JOIN u ON u.job_url = a.job_url
"""

RECORDED_APPLICATIONS_SQL = """
WITH u AS (SELECT job_url, min(id) AS listing_id FROM listing_queue WHERE job_url IS NOT NULL GROUP BY 1)
SELECT a.id, a.job_site_id, u.listing_id AS job_listing_id, a.job_title, a.job_url, a.status, a.applied_at
FROM application_log a LEFT JOIN u ON u.job_url = a.job_url WHERE a.status = 'success'
"""

LISTING_REQUISITION_IDS_SQL = f"""
SELECT id, coalesce(nullif(regexp_extract(job_url, '[0-9]{{2}}-[0-9]{{4,10}}', 0), ''),
                    nullif(regexp_extract(job_title, '[0-9]{{2}}-[0-9]{{4,10}}', 0), ''),
                    nullif({R.strip('external_job_id')}, '')) AS ext
FROM listing_queue
"""

RENDERED_TEMPLATES_SQL = f"""
SELECT l.id, replace(replace(s.search_url_template, '{{keyword}}', 'data engineer'), '{{location}}', 'Remote') AS search_url,
       replace(s.apply_url_template, '{{job_id}}', {R.strip('l.external_job_id')}) AS apply_url
FROM listing_queue l JOIN career_sites s ON s.id = l.job_site_id
"""

RUN_CAPS_SQL = f"""
WITH r AS (SELECT a.id, row_number() OVER (PARTITION BY a.job_site_id, {R.utc_date('a.applied_at')}
                                           ORDER BY a.applied_at, a.id) AS rank,
                  coalesce(s.max_applications_per_run, 10) AS cap
           FROM application_log a LEFT JOIN career_sites s ON s.id = a.job_site_id)
SELECT id, CAST(rank AS INT) AS rank, (cap >= 999999 OR rank <= cap) AS allowed,
       CAST(CASE WHEN cap >= 999999 THEN NULL ELSE greatest(cap - rank, 0) END AS INT) AS remaining
FROM r
"""

RUN_PLAN_SQL = """
WITH s AS (SELECT s.id AS job_site_id, p.name AS platform, s.max_applications_per_run AS cap
           FROM career_sites s LEFT JOIN ats_platforms p ON p.id = s.ats_platform_id WHERE s.is_active),
cfg AS (SELECT job_site_id, arg_max(config_json, id) AS listing_config FROM site_selectors
        WHERE type = 'listing' AND job_site_id IS NOT NULL GROUP BY 1),
c AS (SELECT l.id, l.job_site_id, l.created_at FROM listing_queue l
      WHERE l.status IN ('discovered', 'ready_to_apply')
        AND NOT EXISTS (SELECT 1 FROM application_log a WHERE a.status = 'success' AND a.job_listing_id = l.id)
        AND NOT EXISTS (SELECT 1 FROM application_log a WHERE a.status = 'success' AND a.job_url = l.job_url)),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.job_site_id ORDER BY c.created_at, c.id) AS rank FROM c)
SELECT r.job_site_id, r.id AS listing_id, CAST(r.rank AS INT) AS rank, s.platform, cfg.listing_config
FROM r JOIN s ON s.job_site_id = r.job_site_id LEFT JOIN cfg ON cfg.job_site_id = r.job_site_id
WHERE coalesce(s.cap, 10) >= 999999 OR r.rank <= coalesce(s.cap, 10)
"""

RUN_DURATION_TEXT_SQL = """
SELECT run_id,
       CASE WHEN duration_sec >= 60 THEN CAST(duration_sec // 60 AS VARCHAR) || 'm ' || CAST(duration_sec % 60 AS VARCHAR) || 's'
            ELSE CAST(duration_sec AS VARCHAR) || 's' END AS duration_text,
       CAST(CASE WHEN jobs_total = 0 THEN 0 ELSE floor(100.0 * jobs_with_ats / jobs_total) END AS INT) AS pct_with_link,
       CAST(len(list_filter(map_values(results), lambda v: v = 'failed')) AS INT) AS steps_failed
FROM run_log
"""

RUN_LOG_ROWS_SQL = """
SELECT run_id, CAST(run_ts AS TIMESTAMPTZ) AS started_at, duration_sec, results['step1'] AS step1,
       results['step2'] AS step2, results['step3'] AS step3, results['step4'] AS step4, jobs_total, jobs_with_ats, platforms
FROM run_log
"""

UPDATED_LISTINGS_SQL = f"""
WITH u AS (SELECT job_site_id, {R.strip('external_job_id')} AS k, update_id, status, error, updated_at,
                  coalesce(CASE WHEN regexp_matches({R.strip('attempts_increment')}, '^[+-]?[0-9]+$')
                                THEN TRY_CAST({R.strip('attempts_increment')} AS INTEGER) END, 0) AS inc
           FROM status_updates),
f AS (SELECT job_site_id, k, sum(inc) AS inc, arg_max(status, (updated_at, update_id)) AS status,
             max(updated_at) AS updated_at, arg_max(error, (updated_at, update_id)) FILTER (WHERE error IS NOT NULL) AS err
      FROM u GROUP BY 1, 2),
l AS (SELECT l.*, {R.strip('l.external_job_id')} AS k FROM listing_queue l)
SELECT l.id, CAST(NULL AS BIGINT) AS update_id, true AS matched, l.job_site_id, l.external_job_id,
       coalesce(f.status, l.status) AS status,
       CAST(CASE WHEN f.k IS NULL THEN l.attempts ELSE coalesce(l.attempts, 0) + f.inc END AS INTEGER) AS attempts,
       coalesce(f.err, l.last_error) AS last_error, coalesce(f.updated_at, l.updated_at) AS updated_at
FROM l LEFT JOIN f ON f.job_site_id = l.job_site_id AND f.k = l.k
UNION ALL
SELECT NULL, u.update_id, false, NULL, NULL, NULL, NULL, NULL, NULL FROM u
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.job_site_id = u.job_site_id AND l.k = u.k)
"""

DISCOVERED_QUEUE_SQL = f"""
WITH k AS (SELECT seq, href, card_text, {R.key()} AS job_key FROM search_hits WHERE {R.key()} IS NOT NULL),
f AS (SELECT job_key, min(seq) AS seq FROM k GROUP BY job_key),
c AS (SELECT DISTINCT k.job_key, k.seq, k.href, k.card_text FROM k JOIN f ON k.job_key = f.job_key AND k.seq = f.seq),
t AS (SELECT DISTINCT {R.strip('external_job_id')} AS job_key FROM listing_queue
      WHERE job_site_id = 1 AND {R.strip('external_job_id')} <> ''),
n AS (SELECT * FROM c WHERE job_key NOT IN (SELECT job_key FROM t))
SELECT id, job_site_id, external_job_id, job_title, job_url, status, attempts, last_error, created_at, updated_at
FROM listing_queue
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM listing_queue) + row_number() OVER (ORDER BY seq) AS id, 1 AS job_site_id,
       job_key AS external_job_id,
       list_filter({R.card_lines()}, lambda x: NOT regexp_full_match(x, '[0-9]+[hdmw]'))[1] AS job_title,
       {R.absolute('href')} AS job_url, 'discovered' AS status, 0 AS attempts, NULL AS last_error,
       TIMESTAMP '{DEFAULT_NOW.isoformat(sep=" ")}' AS created_at, TIMESTAMP '{DEFAULT_NOW.isoformat(sep=" ")}' AS updated_at
FROM n
"""

STALE_LISTINGS_SQL = """
WITH c AS (SELECT max(updated_at) - INTERVAL 14 DAY AS cutoff FROM listing_queue)
SELECT job_site_id, count(*) AS open_listings, count(*) FILTER (WHERE updated_at < cutoff) AS stale_listings,
       min(CASE WHEN updated_at < cutoff THEN updated_at END) AS oldest_stale_update
FROM listing_queue, c WHERE status IN ('discovered', 'ready_to_apply') GROUP BY job_site_id
"""

SEEDED_PLATFORMS_SQL = f"""
WITH seeds AS (SELECT * FROM (VALUES {', '.join(f'({i}, {R.q(n)})' for i, n in enumerate(rules.platform_names(), start=1))})
               AS t(ord, name)),
new AS (SELECT ord, name FROM seeds WHERE name NOT IN (SELECT name FROM ats_platforms))
SELECT id, name, class_handler, is_headless_required, created_at FROM ats_platforms
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM ats_platforms) + row_number() OVER (ORDER BY ord) AS INTEGER) AS id, name,
       'handlers.Generic' AS class_handler, true AS is_headless_required,
       TIMESTAMP '{DEFAULT_NOW.isoformat(sep=" ")}' AS created_at
FROM new
"""


def _tracker_time(ts: str) -> str:
    return (f"CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN strftime({ts}, '%Y-%m-%dT%H:%M:%S') "
            f"ELSE strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f') END")


TRACKER_ROWS_SQL = f"""
SELECT job_site_id AS site, coalesce(external_job_id, '') AS external_id, coalesce(job_title, '') AS job_title,
       coalesce(job_url, '') AS job_url, '' AS location, '' AS job_type, '' AS salary, '' AS description,
       '' AS requirements, '' AS posted_date, '' AS company, '' AS industry, coalesce(status, '') AS status,
       coalesce(CAST(attempts AS VARCHAR), '') AS attempts, coalesce(last_error, '') AS last_error,
       coalesce({_tracker_time('created_at')}, '') AS discovered_at, coalesce({_tracker_time('updated_at')}, '') AS updated_at
FROM listing_queue
"""

CROSS_SITE_DUPLICATES_SQL = """
SELECT job_url, count(DISTINCT job_site_id) AS sites, count(*) AS listings, list_sort(list(DISTINCT job_site_id)) AS site_ids
FROM listing_queue WHERE job_url IS NOT NULL AND job_url <> '' GROUP BY job_url HAVING count(DISTINCT job_site_id) > 1
"""
