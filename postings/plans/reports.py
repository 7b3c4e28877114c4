"""Reports and data-quality checks over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..operators import reports as R
from ..session import run_dir
from ..sources.tables import STORE_TABLES, read_table
from ..sql import reference as REF


def _t(spark, root, name):
    return read_table(spark, root, name)


def _store(spark, root):
    return {n: _t(spark, root, n) for n in STORE_TABLES}


def application_summary(spark: SparkSession, root: str) -> DataFrame:
    """Application outcomes per site: success, failed, skipped, other and attempted."""
    return R.application_summary(_t(spark, root, "application_log"))


def daily_site_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily metrics per site, written partitioned by run_date and read back."""
    m = R.daily_site_metrics(_t(spark, root, "listing_queue"), _t(spark, root, "application_log"))
    path = f"{out_dir or run_dir(spark, 'daily_site_metrics')}/metrics"
    # one day's metrics are one row per site, so each date folder is written by one task as one file
    m.repartition("run_date").write.mode("errorifexists").partitionBy("run_date").parquet(path)
    back = spark.read.schema(m.schema).parquet(path)
    return back.select("run_date", "job_site_id", "found", "attempted", "succeeded", "failed", "avg_seconds")


def daily_metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Application metrics per site and day, per day and in total, in one result."""
    return R.daily_metrics_rollup(_t(spark, root, "application_log"))


def site_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per site: listings, applied listings, applications, successes and conversion rates."""
    return R.site_funnel(_t(spark, root, "career_sites"), _t(spark, root, "listing_queue"),
                         _t(spark, root, "application_log"))


def status_report(spark: SparkSession, root: str) -> DataFrame:
    """One report frame: store table row counts, status breakdowns and the site list with active
    flags."""
    return R.status_report(_store(spark, root))


def form_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per site: approximate median and 90th percentile of time spent on application forms."""
    return R.form_time_quantiles(_t(spark, root, "application_log"))


def recent_applications(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent applications, newest first."""
    return R.recent_applications(_t(spark, root, "application_log"), n)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose enumerated column holds a value outside its allowed set."""
    return Q.check_domains(_store(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once in the store tables."""
    return Q.check_unique(_store(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-null reference points to no parent row."""
    return Q.check_foreign_keys(_store(spark, root))


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in required store columns, and selector rows attached to neither platform nor site."""
    return Q.check_required(_store(spark, root))


# ---- reference SQL (DuckDB) for the jobs above -------------------------------------------------

SITE_OUTCOMES_SQL = """
SELECT job_site_id, count(*) FILTER (WHERE status = 'success') AS success, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) - count(*) FILTER (WHERE status = 'success') - count(*) FILTER (WHERE status = 'failed') - count(*) FILTER (WHERE status = 'skipped') AS other,
       count(*) FILTER (WHERE status = 'success') + count(*) FILTER (WHERE status = 'failed') AS attempted, count(*) AS total
FROM application_log GROUP BY job_site_id
"""

DAILY_SITE_METRICS_SQL = f"""
WITH f AS (SELECT {REF.utc_date('created_at')} AS run_date, job_site_id, count(*) AS found FROM listing_queue GROUP BY 1, 2),
a AS (SELECT {REF.utc_date('applied_at')} AS run_date, job_site_id,
             count(*) FILTER (WHERE status IN ('success', 'failed')) AS attempted, count(*) FILTER (WHERE status = 'success') AS succeeded,
             count(*) FILTER (WHERE status = 'failed') AS failed,
             avg(CASE WHEN status IN ('success', 'failed') THEN duration_sec END) AS avg_seconds
      FROM application_log GROUP BY 1, 2)
SELECT coalesce(f.run_date, a.run_date) AS run_date, coalesce(f.job_site_id, a.job_site_id) AS job_site_id,
       coalesce(found, 0) AS found, coalesce(attempted, 0) AS attempted, coalesce(succeeded, 0) AS succeeded,
       coalesce(a.failed, 0) AS failed, avg_seconds
FROM f FULL OUTER JOIN a ON f.run_date = a.run_date AND f.job_site_id = a.job_site_id
"""

METRICS_ROLLUP_SQL = f"""
SELECT CASE grouping(run_date, job_site_id) WHEN 0 THEN 'site_day' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       run_date, job_site_id, count(*) FILTER (WHERE status IN ('success', 'failed')) AS attempted,
       count(*) FILTER (WHERE status = 'success') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
       avg(CASE WHEN status IN ('success', 'failed') THEN duration_sec END) AS avg_seconds
FROM (SELECT {REF.utc_date('applied_at')} AS run_date, job_site_id, status, duration_sec FROM application_log)
GROUP BY ROLLUP (run_date, job_site_id)
HAVING count(*) > 0
"""

SITE_FUNNEL_SQL = """
WITH ids AS (SELECT id AS job_site_id FROM career_sites UNION SELECT job_site_id FROM listing_queue
             UNION SELECT job_site_id FROM application_log),
l AS (SELECT job_site_id, count(*) AS listings, count(*) FILTER (WHERE status = 'applied') AS applied FROM listing_queue GROUP BY 1),
a AS (SELECT job_site_id, count(*) AS applications, count(*) FILTER (WHERE status = 'success') AS successes,
             count(*) FILTER (WHERE status = 'failed') AS failed FROM application_log GROUP BY 1)
SELECT i.job_site_id, i.job_site_id IN (SELECT id FROM career_sites) AS known_site,
       coalesce(l.listings, 0) AS listings, coalesce(l.applied, 0) AS applied_listings,
       coalesce(a.applications, 0) AS applications, coalesce(a.successes, 0) AS successes,
       CASE WHEN coalesce(a.successes, 0) + coalesce(a.failed, 0) > 0
            THEN a.successes / (a.successes + a.failed) END AS success_rate,
       CASE WHEN coalesce(l.listings, 0) > 0 THEN l.applied / l.listings END AS listing_conversion
FROM ids i LEFT JOIN l USING (job_site_id) LEFT JOIN a USING (job_site_id)
"""

STORE_STATUS_REPORT_SQL = """
SELECT 'table' AS section, 'ats_platforms' AS label, count(*) AS value FROM ats_platforms
UNION ALL SELECT 'table', 'career_sites', count(*) FROM career_sites
UNION ALL SELECT 'table', 'site_selectors', count(*) FROM site_selectors
UNION ALL SELECT 'table', 'listing_queue', count(*) FROM listing_queue
UNION ALL SELECT 'table', 'application_log', count(*) FROM application_log
UNION ALL SELECT 'listing_status', coalesce(status, '(null)'), count(*) FROM listing_queue GROUP BY status
UNION ALL SELECT 'application_status', coalesce(status, '(null)'), count(*) FROM application_log GROUP BY status
UNION ALL SELECT 'site', CAST(id AS VARCHAR), CASE WHEN is_active THEN 1 ELSE 0 END FROM career_sites
"""

NEWEST_APPLICATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY applied_at DESC, id) AS INT) AS position, id, job_site_id, status, applied_at
FROM application_log ORDER BY applied_at DESC, id LIMIT 10
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT 'career_sites' AS table_name, CAST(id AS BIGINT) AS row_id, 'category' AS column_name, category AS bad_value
FROM career_sites WHERE category NOT IN ('System integrator', 'Consulting firm', 'Staffing vendor', 'Product Company')
UNION ALL SELECT 'site_selectors', id, 'type', type FROM site_selectors WHERE type NOT IN ('listing', 'application')
UNION ALL SELECT 'listing_queue', id, 'status', status FROM listing_queue
  WHERE status NOT IN ('discovered', 'ready_to_apply', 'applied', 'failed', 'blacklisted')
UNION ALL SELECT 'application_log', id, 'status', status FROM application_log
  WHERE status NOT IN ('success', 'failed', 'skipped')
"""

DUPLICATE_KEYS_SQL = """
SELECT 'ats_platforms.id' AS check_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM ats_platforms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'career_sites.id', CAST(id AS VARCHAR), count(*) FROM career_sites WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'site_selectors.id', CAST(id AS VARCHAR), count(*) FROM site_selectors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'listing_queue.id', CAST(id AS VARCHAR), count(*) FROM listing_queue WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'application_log.id', CAST(id AS VARCHAR), count(*) FROM application_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'career_sites.domain', domain, count(*) FROM career_sites WHERE domain IS NOT NULL GROUP BY domain HAVING count(*) > 1
UNION ALL SELECT 'listing_queue.job_site_id+external_job_id', CAST(job_site_id AS VARCHAR) || '|' || external_job_id, count(*)
  FROM listing_queue WHERE job_site_id IS NOT NULL AND external_job_id IS NOT NULL
  GROUP BY job_site_id, external_job_id HAVING count(*) > 1
"""

DANGLING_REFERENCES_SQL = """
SELECT 'career_sites.ats_platform_id' AS reference, CAST(id AS BIGINT) AS child_id, CAST(ats_platform_id AS BIGINT) AS missing_value
FROM career_sites WHERE ats_platform_id IS NOT NULL AND ats_platform_id NOT IN (SELECT id FROM ats_platforms)
UNION ALL SELECT 'site_selectors.ats_platform_id', id, ats_platform_id FROM site_selectors
  WHERE ats_platform_id IS NOT NULL AND ats_platform_id NOT IN (SELECT id FROM ats_platforms)
UNION ALL SELECT 'site_selectors.job_site_id', id, job_site_id FROM site_selectors
  WHERE job_site_id IS NOT NULL AND job_site_id NOT IN (SELECT id FROM career_sites)
UNION ALL SELECT 'listing_queue.job_site_id', id, job_site_id FROM listing_queue
  WHERE job_site_id IS NOT NULL AND job_site_id NOT IN (SELECT id FROM career_sites)
UNION ALL SELECT 'application_log.job_site_id', id, job_site_id FROM application_log
  WHERE job_site_id IS NOT NULL AND job_site_id NOT IN (SELECT id FROM career_sites)
UNION ALL SELECT 'application_log.job_listing_id', id, job_listing_id FROM application_log
  WHERE job_listing_id IS NOT NULL AND job_listing_id NOT IN (SELECT id FROM listing_queue)
"""

MISSING_REQUIRED_SQL = """
SELECT 'ats_platforms' AS table_name, CAST(id AS BIGINT) AS row_id, 'name' AS column_name FROM ats_platforms WHERE name IS NULL
UNION ALL SELECT 'ats_platforms', id, 'class_handler' FROM ats_platforms WHERE class_handler IS NULL
UNION ALL SELECT 'career_sites', id, 'company_name' FROM career_sites WHERE company_name IS NULL
UNION ALL SELECT 'career_sites', id, 'domain' FROM career_sites WHERE domain IS NULL
UNION ALL SELECT 'career_sites', id, 'category' FROM career_sites WHERE category IS NULL
UNION ALL SELECT 'career_sites', id, 'search_url_template' FROM career_sites WHERE search_url_template IS NULL
UNION ALL SELECT 'site_selectors', id, 'type' FROM site_selectors WHERE type IS NULL
UNION ALL SELECT 'site_selectors', id, 'config_json' FROM site_selectors WHERE config_json IS NULL
UNION ALL SELECT 'listing_queue', id, 'job_site_id' FROM listing_queue WHERE job_site_id IS NULL
UNION ALL SELECT 'listing_queue', id, 'external_job_id' FROM listing_queue WHERE external_job_id IS NULL
UNION ALL SELECT 'listing_queue', id, 'job_url' FROM listing_queue WHERE job_url IS NULL
UNION ALL SELECT 'application_log', id, 'job_site_id' FROM application_log WHERE job_site_id IS NULL
UNION ALL SELECT 'application_log', id, 'status' FROM application_log WHERE status IS NULL
UNION ALL SELECT 'site_selectors', id, 'ats_platform_id|job_site_id' FROM site_selectors
  WHERE ats_platform_id IS NULL AND job_site_id IS NULL
"""
