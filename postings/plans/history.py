"""Jobs over what happened in the course of time: blocks of the crawler, listing statuses, postings per
period and postings that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import periods as P
from ..operators import reposts
from ..session import run_dir
from ..sources import versions
from ..sources.tables import read_table
from ..sql import reference as R
from .hits import INGESTED_JOBS_SQL, POSTING_ACTIVITY_SQL
from .pages import BLOCKED_SHELLS_SQL


def crawl_block_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which the board blocked the crawler, to choose waiting times that outlast a block."""
    return P.crawl_block_periods(read_table(spark, root, "job_pages"))


def listing_status_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How long each listing was in each status, to see where applications get stuck. The tracker keeps only
    the last status; the history is written as a new version of its own table."""
    table = f"{out_dir or run_dir(spark, 'listing_status_history')}/history"
    versions.write_version(P.listing_status_history(read_table(spark, root, "status_updates")), table)
    return versions.read_current(spark, table)


def postings_in_period(spark: SparkSession, root: str, periods: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Cards and distinct postings found in any date range (``periods``: ``first_day, last_day``), answered
    from one stored summary per day. By default the 1, 7 and 28 days up to every day with cards."""
    folder = f"{out_dir or run_dir(spark, 'postings_in_period')}/days"
    P.store_day_summaries(read_table(spark, root, "search_hits"), folder)
    days = P.summary_table(spark, folder).read()
    return P.postings_in_periods(P.trailing_periods(days) if periods is None else periods, days)


def reposted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Postings that were taken down and posted again under a new id, so that nobody applies twice."""
    return reposts.reposted_jobs(read_table(spark, root, "search_hits"))


# ---- reference SQL (DuckDB) for the jobs above -------------------------------------------------

BLOCK_PERIODS_SQL = f"""
WITH b AS ({BLOCKED_SHELLS_SQL}),
p AS (SELECT j.page_id, fetched_at, coalesce(blocked, false) OR coalesce(http_status IN (403, 429), false) AS blocked
      FROM job_pages j JOIN b ON b.page_id = j.page_id),
g AS (SELECT *, count(*) FILTER (WHERE NOT blocked) OVER (ORDER BY fetched_at, page_id) AS free FROM p)
SELECT arg_min(page_id, (fetched_at, page_id)) AS first_page_id, min(fetched_at) AS blocked_from,
       (SELECT f.fetched_at FROM g f WHERE NOT f.blocked AND f.free = g.free + 1) AS free_again, count(*) AS blocked_pages
FROM g WHERE blocked GROUP BY free
"""

STATUS_PERIODS_SQL = f"""
WITH u AS (SELECT job_site_id, {R.strip('external_job_id')} AS external_job_id, updated_at, arg_max(status, update_id) AS status
           FROM status_updates WHERE {R.strip('external_job_id')} <> '' GROUP BY 1, 2, 3),
l AS (SELECT *, coalesce(lag(status) OVER w <> status, true) AS begins FROM u WINDOW w AS (PARTITION BY job_site_id, external_job_id ORDER BY updated_at)),
n AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY job_site_id, external_job_id ORDER BY updated_at) AS period FROM l),
p AS (SELECT job_site_id, external_job_id, period, any_value(status) AS status, min(updated_at) AS valid_from, count(*) AS updates
      FROM n GROUP BY 1, 2, 3)
SELECT job_site_id, external_job_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY job_site_id, external_job_id ORDER BY period) AS valid_to, updates
FROM p
"""

_fold = lambda x: f"nullif(lower({R.strip(f'regexp_replace({x}, {R.q(R.SPACES)}, {R.q(chr(32))}, {R.q(chr(103))})')}), '')"

REPOSTED_JOBS_SQL = f"""
WITH RECURSIVE i AS ({INGESTED_JOBS_SQL}), a AS ({POSTING_ACTIVITY_SQL}),
p AS (SELECT i.job_key, first_seen, last_seen, {_fold('title_parsed')} AS t, {_fold('location')} AS l, {_fold(R.clean_company('company'))} AS c
      FROM i JOIN a ON a.job_key = i.job_key),
prev AS (SELECT x.job_key, y.job_key AS previous_key FROM p x JOIN p y ON x.t = y.t AND x.l = y.l AND x.c = y.c AND y.last_seen < x.first_seen
         QUALIFY row_number() OVER (PARTITION BY x.job_key ORDER BY y.last_seen DESC, y.job_key) = 1),
chain AS (SELECT job_key, previous_key, previous_key AS original_key, 1 AS reposts FROM prev
          UNION ALL SELECT c.job_key, c.previous_key, v.previous_key, c.reposts + 1 FROM chain c JOIN prev v ON v.job_key = c.original_key)
SELECT job_key, previous_key, original_key, reposts FROM chain QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY reposts DESC) = 1
"""
