"""Jobs over the jobs file: link classification, platform grouping, enrichment state and outbound
position payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions import urls as U
from ..functions.strings import job_key, nonempty
from ..operators import attempts as A
from ..operators import jobs as J
from ..operators import links as L
from ..operators import pages as P
from ..operators.ordered import first_n, number_within
from ..session import run_dir, saved
from ..sources import files, versions
from ..sources.tables import read_table
from ..sql import reference as R
from .pages import RESOLVED_LINKS_SQL
from .store import DEFAULT_NOW


def _jobs(spark, root):
    return read_table(spark, root, "job_records")


def detect_platform(spark: SparkSession, root: str) -> DataFrame:
    """Hiring platform of each jobs-file link by the ordered platform rules."""
    j = _jobs(spark, root).select("seq", J.link_url().alias("url"))
    return j.select("seq", "url", U.detect_platform("url").alias("platform"))


def classify_job_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each jobs-file link looks like a specific posting, with the first failed test."""
    j = _jobs(spark, root).select("seq", J.link_url().alias("url"))
    r = j.select("seq", "url", U.reject_reason("url").alias("reject_reason"))
    return r.select("seq", "url", F.col("reject_reason").isNull().alias("is_job_url"), "reject_reason")


def platform_counts(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per platform bucket of the jobs file, the unknown bucket included."""
    return J.platform_counts(_jobs(spark, root))


def group_jobs_by_platform(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Jobs grouped by platform: written one folder per platform, with the sorted platform list and
    counts written beside it; returns the grouped rows read back."""
    grouped = J.group_by_platform(_jobs(spark, root))
    out = out_dir or run_dir(spark, "group_jobs_by_platform")
    files.write_by_platform(grouped, f"{out}/by_platform")
    listing = grouped.groupBy("platform").agg(F.count(F.lit(1)).alias("jobs")).orderBy("platform")
    listing.coalesce(1).write.mode("errorifexists").json(f"{out}/platforms")
    back = spark.read.schema(grouped.schema).parquet(f"{out}/by_platform")
    return back.select("platform", "seq", "position", "job_key", "title", "url", "board_url", "platform_jobs")


def known_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct named platforms among jobs with a link, sorted."""
    return J.known_platforms(_jobs(spark, root))


def read_jobs_file(spark: SparkSession, root: str) -> DataFrame:
    """Jobs-file rows of both shapes as one typed flat frame with back-filled keys and parsed times."""
    return J.read_jobs(_jobs(spark, root))


def pending_enrichment(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Jobs still waiting for link enrichment among the first ``limit`` rows (all rows by default)."""
    return J.pending_enrichment(_jobs(spark, root), limit)


def resume_stats(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """How much of the enrichment window is done and remaining, by attempted flag and by found link."""
    return J.resume_stats(_jobs(spark, root), limit)


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Postings held by more than one jobs-file row, with their row positions."""
    return J.duplicate_records(_jobs(spark, root))


def enrichment_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per scrape day: jobs-file rows, rows with a link, attempted rows and the link percentage."""
    return J.enrichment_coverage_by_day(_jobs(spark, root))


def run_summary(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Summary of the jobs file, appended as one JSON line to the run log; returns the summary.

    The line also has the run's id and time, and its counts under the run log's own names, so it
    reads back like the lines of other runs."""
    summary = J.run_summary(_jobs(spark, root))
    path = f"{log_dir or run_dir(spark, 'run_summary')}/run_log"
    now = dt.datetime.now(dt.timezone.utc)
    line = summary.coalesce(1).withColumns({
        "run_id": F.lit(int(now.timestamp() * 1000)), "timestamp": F.lit(now.isoformat(timespec="seconds")),
        "jobs_with_ats": F.col("jobs_with_link")})
    files.append_run_log(line, path)
    return summary


def clear_enrichment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleared jobs file written as a new version; the count of rows that had any link field is
    written beside it."""
    cleared = J.clear_enrichment(_jobs(spark, root))
    out = out_dir or run_dir(spark, "clear_enrichment")
    versions.write_version(cleared, f"{out}/jobs")
    back = versions.read_current(spark, f"{out}/jobs")
    versions.write_version(back.agg(F.count_if("had_any").alias("rows_with_any")), f"{out}/report", "json")
    return back.select("seq", "ats_url", "ats_platform", "ats_attempted", "had_any")


def first_n_jobs(spark: SparkSession, root: str, n: int | None = 5) -> DataFrame:
    """Preview of the first ``n`` jobs-file rows in file order."""
    return J.first_n_jobs(_jobs(spark, root), n)


def unseen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Links found by enrichment attempts that no jobs-file row holds yet."""
    return A.unseen_urls(read_table(spark, root, "enrich_attempts"), _jobs(spark, root))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive enrichment failures per worker and the cooldown action of each attempt."""
    return A.failure_streaks(read_table(spark, root, "enrich_attempts"))


def company_posting_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned company name: jobs-file rows, distinct postings and named platforms."""
    return J.company_posting_counts(_jobs(spark, root))


def worker_cooldown_time(spark: SparkSession, root: str) -> DataFrame:
    """Per enrichment worker and UTC day: attempts, failures, cooldowns and seconds spent cooling
    down."""
    return A.cooldown_time(read_table(spark, root, "enrich_attempts"))


def build_position_payloads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Position rows numbered into batches of 50; each batch is written as one payload row."""
    rows = J.position_rows(_jobs(spark, root))
    out = out_dir or run_dir(spark, "build_position_payloads")
    J.position_payloads(rows).write.mode("errorifexists").parquet(f"{out}/payloads")
    return rows.select("seq", "batch", *J.POSITION_FIELDS)


def ingest_positions(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Insert positions whose source_uid is new (not in the store, first by seq), appending them to
    the position store; per batch: rows, inserted, duplicates."""
    rows = J.position_rows(_jobs(spark, root))
    store = f"{store_dir or run_dir(spark, 'ingest_positions')}/positions"
    existing = versions.read_current(spark, store)
    first = rows.where(F.col("source_uid").isNotNull()).groupBy("source_uid").agg(F.min("seq").alias("_first"))
    if existing is not None:
        first = first.join(existing.select("source_uid").distinct(), "source_uid", "left_anti")
    flagged = rows.join(first, "source_uid", "left").withColumn(
        "inserted", F.coalesce(F.col("seq") == F.col("_first"), F.lit(False)))
    inserted = flagged.where("inserted").drop("_first", "inserted")
    if existing is not None:
        inserted = existing.unionByName(inserted)
    versions.write_version(inserted, store)
    return flagged.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("inserted").alias("inserted"),
        F.count_if(~F.col("inserted")).alias("duplicates"))


def enrich_apply_links(spark: SparkSession, root: str, limit: int | None = None, batch_size: int = 1_000_000,
                       state_dir: str | None = None) -> DataFrame:
    """Resolve links for pending jobs from their detail pages and merge them into the jobs file.

    The pages of pending jobs (within the first ``limit`` rows by seq) are parsed in batches of ``batch_size``
    by page_id. After each batch, the jobs whose last page was in it are resolved and the jobs file is written
    as a new version with all its columns, so a stop loses at most one batch. A rerun with the same
    ``state_dir`` parses only pages, and resolves only rows, that no batch has committed."""
    jobs, pages = _jobs(spark, root), read_table(spark, root, "job_pages")
    state = state_dir or run_dir(spark, "enrich_apply_links")
    done_dir, links_dir, file_dir = f"{state}/resolved", f"{state}/page_links", f"{state}/jobs"
    base = jobs.withColumns({
        "job_key": job_key(),
        "ats_url": F.coalesce(nonempty("ats_url"), nonempty(F.col("ats.url")), F.col("ats_url")),
        "ats_platform": F.coalesce(nonempty("ats_platform"), nonempty(F.col("ats.platform")), F.col("ats_platform"))})

    def committed(table_dir: str, schema: str) -> DataFrame:
        paths = [versions.version_path(table_dir, v) for v in versions.committed_versions(spark, table_dir)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def resolved() -> DataFrame:
        return committed(done_dir, "seq BIGINT, ats_url STRING, ats_platform STRING")

    def parsed() -> DataFrame:
        return committed(links_dir, "page_id BIGINT, job_id STRING, url STRING, platform STRING, layer INT, fetched_at TIMESTAMP")

    def write_jobs_file() -> None:
        r = resolved().select("seq", F.struct("ats_url", "ats_platform").alias("_r"))
        found = F.col("_r").isNotNull()
        merged = base.join(r, "seq", "left").withColumns({
            "ats_url": F.when(found, F.col("_r.ats_url")).otherwise(F.col("ats_url")),
            "ats_platform": F.when(found, F.col("_r.ats_platform")).otherwise(F.col("ats_platform")),
            "ats_attempted": F.when(found, True).otherwise(F.col("ats_attempted")),
            "newly_attempted": found & F.col("job_key").isNotNull()})
        versions.write_version(merged.drop("_r"), file_dir)

    pending = first_n(base.where(~F.coalesce(F.col("ats_attempted"), F.lit(False))).select("seq", "job_key"), limit)
    pending = pending.join(resolved().select("seq"), "seq", "left_anti")
    page_ids = pages.select("page_id", F.col("job_id").alias("job_key")).where(F.col("job_key").isNotNull())
    todo = saved(pending.where(F.col("job_key").isNull()).unionByName(pending.join(page_ids, "job_key", "left_semi")), "jobs-to-resolve")
    unparsed = page_ids.join(todo, "job_key", "left_semi").join(parsed().select("page_id"), "page_id", "left_anti")
    batch = F.floor((F.col("_n") - 1) / F.lit(batch_size)).cast("bigint").alias("batch")
    unparsed = saved(number_within(unparsed, ["page_id"], name="_n").select("page_id", "job_key", batch), "pages-to-parse")
    last = unparsed.groupBy("job_key").agg(F.max("batch").alias("batch"))
    todo = saved(todo.join(last, "job_key", "left").select("seq", "job_key", F.coalesce("batch", F.lit(0)).alias("batch")), "job-batches")
    # one row per batch comes to the driver to drive the loop
    ranges = {r.batch: r for r in unparsed.groupBy("batch").agg(F.min("page_id").alias("low"), F.max("page_id").alias("high")).collect()}
    for b in sorted({r.batch for r in todo.select("batch").distinct().collect()} | set(ranges)):
        if b in ranges:  # the range lets the scan skip the source of all other pages
            own = pages.where(F.col("page_id").between(ranges[b].low, ranges[b].high)).join(
                unparsed.where(F.col("batch") == b).select("page_id"), "page_id", "left_semi")
            versions.write_version(P.resolve_apply_url(own), links_dir)
        part = todo.where(F.col("batch") == b)
        links = P.links_per_job(parsed().join(part.select(F.col("job_key").alias("job_id")), "job_id", "left_semi"))
        versions.write_version(part.join(links, "job_key", "left").select(
            "seq", F.col("best.url").alias("ats_url"),
            F.when(F.col("best.url").isNotNull(), F.coalesce(F.col("best.platform"), F.lit("unknown"))).alias("ats_platform")), done_dir)
        write_jobs_file()
    if not ranges and todo.isEmpty():
        write_jobs_file()
    return versions.read_current(spark, file_dir).select(
        "seq", "job_key", "ats_url", "ats_platform", "ats_attempted", "newly_attempted")


def enrich_clicked_links(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Enriched jobs, completed with links that only appeared after a click on the apply button; the jobs
    file with them is written as a new version."""
    state = state_dir or run_dir(spark, "enrich_clicked_links")
    enrich_apply_links(spark, root, state_dir=state)
    enriched = versions.read_current(spark, f"{state}/jobs")
    filled = L.fill_clicked_links(enriched, read_table(spark, root, "apply_clicks"), read_table(spark, root, "job_pages"))
    versions.write_version(filled, f"{state}/clicked_jobs")
    return versions.read_current(spark, f"{state}/clicked_jobs").select(
        "seq", "job_key", "ats_url", "ats_platform", "ats_attempted", "click_id")


def same_job_groups(spark: SparkSession, root: str) -> DataFrame:
    """Postings that lead to the same application form under different ids."""
    return L.same_job_groups(_jobs(spark, root), read_table(spark, root, "enrich_attempts"),
                             read_table(spark, root, "apply_clicks"), read_table(spark, root, "job_pages"))


def pages_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages that the next crawl must fetch, with what is known of each posting."""
    return L.pages_to_fetch(read_table(spark, root, "search_hits"), _jobs(spark, root), read_table(spark, root, "job_pages"))


def write_jobs_file(spark: SparkSession, root: str, now=None, table_dir: str | None = None) -> DataFrame:
    """The jobs file in its flat shape, with job count and update time, replacing the earlier file as a
    whole; read back from what was written. Without any job the earlier file stays."""
    out = f"{table_dir or run_dir(spark, 'write_jobs_file')}/jobs_file"
    jobs = J.flat_jobs(_jobs(spark, root))
    files.replace_jobs_file(jobs, out, now or DEFAULT_NOW)
    return files.read_jobs_file(spark, out)


# ---- reference SQL (DuckDB) for the jobs above -------------------------------------------------

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?Z?$"
_ISO_TS = (f"(CASE WHEN regexp_matches(scraped_at, '{_ISO}') THEN try_strptime(regexp_extract(scraped_at, '{_ISO}', 1)"
           f" || ' ' || regexp_extract(scraped_at, '{_ISO}', 2), '%Y-%m-%d %H:%M:%S') END)")

LINK_PLATFORMS_SQL = f"SELECT seq, {R.link()} AS url, {R.platform(R.link())} AS platform FROM job_records"

LINK_CLASSES_SQL = f"""
SELECT seq, url, r IS NULL AS is_job_url, r AS reject_reason
FROM (SELECT seq, {R.link()} AS url, {R.reject_reason(R.link())} AS r FROM job_records)
"""

PLATFORM_BUCKET_COUNTS_SQL = f"""
SELECT {R.bucket()} AS platform, count(*) AS jobs, count({R.link()}) AS with_url FROM job_records GROUP BY 1
"""

NAMED_PLATFORMS_SQL = f"""
SELECT {R.bucket()} AS platform, count(*) AS jobs FROM job_records WHERE {R.bucket()} <> 'unknown' GROUP BY 1
"""

PLATFORM_GROUPS_SQL = f"""
SELECT platform, seq, CAST(row_number() OVER (PARTITION BY platform ORDER BY seq) AS INT) AS position, job_key, title,
       url, board_url, count(*) OVER (PARTITION BY platform) AS platform_jobs
FROM (SELECT {R.bucket()} AS platform, seq, {R.key()} AS job_key, title, {R.link()} AS url, board_url FROM job_records)
"""

PENDING_JOBS_SQL = f"""
SELECT seq, {R.key()} AS job_key FROM job_records
WHERE {R.key()} IS NOT NULL AND NOT coalesce(ats_attempted, false)
"""

ENRICHMENT_WINDOW_STATS_SQL = f"""
SELECT count(*) AS window_rows, count(*) FILTER (WHERE coalesce(ats_attempted, false)) AS done_by_flag,
       count(*) - count(*) FILTER (WHERE coalesce(ats_attempted, false)) AS remaining_by_flag,
       count(nullif(ats_url, '')) AS done_by_value, count(*) - count(nullif(ats_url, '')) AS remaining_by_value,
       count(*) FILTER (WHERE {R.key()} IS NULL) AS keyless
FROM job_records
"""

REPEATED_POSTINGS_SQL = f"""
SELECT {R.key()} AS job_key, count(*) AS copies, list(seq ORDER BY seq) AS seqs,
       (count(ats_url) = 0 OR (count(ats_url) = count(*) AND min(ats_url) = max(ats_url))) AS same_link
FROM job_records WHERE {R.key()} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LINK_COVERAGE_BY_DAY_SQL = f"""
SELECT CAST({_ISO_TS} AS DATE) AS day, count(*) AS rows, count({R.link()}) AS with_link,
       count(*) FILTER (WHERE coalesce(ats_attempted, false)) AS attempted,
       CAST(floor(100.0 * count({R.link()}) / count(*)) AS INT) AS pct
FROM job_records GROUP BY 1
"""

JOBS_RUN_SUMMARY_SQL = f"""
WITH j AS (SELECT nullif({R.strip(R.link())}, '') AS link, {R.strip("coalesce(nullif(ats_platform, ''), nullif(ats.platform, ''))")} AS p,
                  coalesce(ats_attempted, false) AS att, {R.key()} IS NOT NULL AS has_key FROM job_records)
SELECT count(*) AS jobs_total, count(link) AS jobs_with_link,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE floor(100.0 * count(link) / count(*)) END AS INT) AS pct,
       coalesce(list_sort(list(DISTINCT p) FILTER (WHERE link IS NOT NULL AND p IS NOT NULL AND p <> '' AND p <> 'unknown')), []) AS platforms,
       count(*) FILTER (WHERE att) AS attempted, count(*) FILTER (WHERE has_key AND NOT att) AS pending
FROM j
"""

FIRST_JOBS_SQL = f"SELECT seq, {R.key()} AS job_key, title FROM job_records ORDER BY seq LIMIT 5"

UNTRACKED_LINKS_SQL = """
SELECT ats_url AS url, count(*) AS attempts FROM enrich_attempts
WHERE ats_url IS NOT NULL AND ats_url NOT IN (
  SELECT ats_url FROM job_records WHERE ats_url IS NOT NULL UNION SELECT ats.url FROM job_records WHERE ats.url IS NOT NULL)
GROUP BY 1
"""

FAILURE_STREAKS_SQL = """
WITH s AS (SELECT attempt_id, worker_id, ok,
                  row_number() OVER (PARTITION BY worker_id ORDER BY attempted_at, attempt_id) AS pos
           FROM enrich_attempts),
l AS (SELECT attempt_id, worker_id, ok, pos,
             max(CASE WHEN ok THEN pos END) OVER (PARTITION BY worker_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS last_ok
      FROM s),
k AS (SELECT attempt_id, worker_id, CAST(CASE WHEN ok THEN 0 ELSE pos - coalesce(last_ok, 0) END AS INT) AS streak FROM l)
SELECT attempt_id, worker_id, streak,
       CAST(CASE WHEN streak = 0 THEN 0 ELSE (streak - 1) % 5 + 1 END AS INT) AS counter,
       CASE WHEN streak > 0 AND (streak - 1) % 5 + 1 = 3 THEN 'cool20'
            WHEN streak > 0 AND (streak - 1) % 5 + 1 = 5 THEN 'cool40_reset' END AS action
FROM k
"""

CLEARED_LINKS_SQL = """
SELECT seq, CAST(NULL AS VARCHAR) AS ats_url, CAST(NULL AS VARCHAR) AS ats_platform, CAST(NULL AS BOOLEAN) AS ats_attempted,
       (ats_url IS NOT NULL OR ats_platform IS NOT NULL OR ats_attempted IS NOT NULL OR ats IS NOT NULL) AS had_any
FROM job_records
"""

POSITION_INSERTS_SQL = """
WITH b AS (SELECT seq, job_id AS uid, (row_number() OVER (ORDER BY seq) - 1) // 50 AS batch,
                  min(seq) OVER (PARTITION BY job_id) AS first_seq FROM job_records)
SELECT batch, count(*) AS rows, count(*) FILTER (WHERE uid IS NOT NULL AND seq = first_seq) AS inserted,
       count(*) - count(*) FILTER (WHERE uid IS NOT NULL AND seq = first_seq) AS duplicates
FROM b GROUP BY batch
"""

POSITION_ROWS_SQL = f"""
WITH j AS (SELECT *, {R.card_lines("coalesce(title, '')")} AS ls FROM job_records),
o AS (SELECT *, CASE WHEN regexp_full_match(coalesce(ls[1], ''), '[0-9]+[hd]') THEN 1 ELSE 0 END AS i FROM j),
p AS (SELECT *, ls[i + 1] AS p_title, ls[i + 2:] AS rest FROM o)
SELECT seq, CAST(floor((row_number() OVER (ORDER BY seq) - 1) / 50) AS BIGINT) AS batch, job_id AS source_uid,
       coalesce(nullif(job_title_parsed, ''), nullif(p_title, ''), left(title, 255)) AS title,
       coalesce(nullif({R.clean_company('company')}, ''), nullif({R.legacy_company('rest')}, ''), 'Unknown Company')
           AS company_name,
       coalesce(nullif(location, ''), nullif({R.legacy_location('rest')}, '')) AS location, city, state, country,
       CASE WHEN nullif(type, '') IS NOT NULL THEN {R.employment_mode('type')} ELSE {R.legacy_mode('rest')} END
           AS employment_mode,
       {R.legacy_position_type('rest')} AS position_type, coalesce(nullif(ats_url, ''), nullif(board_url, '')) AS job_url,
       company_description AS description, 'job_board' AS source, 'open' AS status
FROM p
"""

_FROM_URL = ("CASE WHEN contains(board_url, 'viewjob/') THEN nullif(rtrim(split_part(string_split(board_url, 'viewjob/')[-1], "
             "'?', 1), '/'), '') END")
_JOB_ID = f"coalesce(nullif(job_id, ''), nullif(external_id, ''), {_FROM_URL})"

_FRACTION = f"rpad(left(substr(regexp_extract(scraped_at, '{_ISO}', 3), 2), 6), 6, '0')"
_ISO_TS_MICROS = (f"(CASE WHEN regexp_matches(scraped_at, '{_ISO}') THEN try_strptime(regexp_extract(scraped_at, '{_ISO}', 1)"
                  f" || ' ' || regexp_extract(scraped_at, '{_ISO}', 2) || '.' || {_FRACTION}, '%Y-%m-%d %H:%M:%S.%f') END)")

JOBS_FILE_ROWS_SQL = f"""
SELECT seq, {_JOB_ID} AS job_id,
       coalesce(nullif(board_url, ''), {R.q(rules.BOARD_BASE + '/viewjob/')} || {_JOB_ID}) AS url, title,
       {R.link()} AS ats_url, nullif({R.strip("coalesce(nullif(ats_platform, ''), nullif(ats.platform, ''))")}, '') AS ats_platform,
       coalesce(source_keywords, []::VARCHAR[]) AS source_keywords, {_ISO_TS_MICROS} AS scraped_ts,
       scraped_at IS NOT NULL AND {_ISO_TS_MICROS} IS NULL AS bad_time
FROM job_records
"""

ENRICHED_JOBS_SQL = f"""
WITH r AS ({RESOLVED_LINKS_SQL}),
best AS (SELECT r.job_id AS job_key,
                arg_min(struct_pack(url := r.url, platform := r.platform), (r.layer, -epoch_us(p.fetched_at), r.url)) AS b
         FROM r JOIN job_pages p ON p.page_id = r.page_id WHERE r.url IS NOT NULL AND r.job_id IS NOT NULL
         GROUP BY r.job_id),
paged AS (SELECT DISTINCT job_id AS job_key FROM job_pages WHERE job_id IS NOT NULL),
j AS (SELECT seq, {R.key()} AS job_key, coalesce(nullif(ats_url, ''), nullif(ats.url, ''), ats_url) AS ats_url,
             coalesce(nullif(ats_platform, ''), nullif(ats.platform, ''), ats_platform) AS ats_platform, ats_attempted
      FROM job_records),
f AS (SELECT j.*, NOT coalesce(ats_attempted, false)
                  AND (j.job_key IS NULL OR j.job_key IN (SELECT job_key FROM paged)) AS resolved FROM j)
SELECT seq, f.job_key,
       CASE WHEN resolved THEN best.b.url ELSE ats_url END AS ats_url,
       CASE WHEN resolved THEN CASE WHEN best.b.url IS NOT NULL THEN coalesce(best.b.platform, 'unknown') END
            ELSE ats_platform END AS ats_platform,
       CASE WHEN resolved THEN true ELSE ats_attempted END AS ats_attempted,
       resolved AND f.job_key IS NOT NULL AS newly_attempted
FROM f LEFT JOIN best ON best.job_key = f.job_key
"""

COOLDOWN_TIME_SQL = f"""
WITH s AS ({FAILURE_STREAKS_SQL})
SELECT s.worker_id, CAST(timezone('UTC', a.attempted_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE NOT a.ok) AS failures, count(*) FILTER (WHERE s.action IS NOT NULL) AS cooldowns,
       CAST(sum(CASE s.action WHEN 'cool20' THEN 20 WHEN 'cool40_reset' THEN 40 ELSE 0 END) AS BIGINT) AS cooldown_sec
FROM s JOIN enrich_attempts a ON a.attempt_id = s.attempt_id
GROUP BY 1, 2
"""

COMPANY_POSTINGS_SQL = f"""
WITH j AS (SELECT nullif({R.clean_company('company')}, '') AS company, {R.key()} AS job_key, {R.bucket()} AS platform
           FROM job_records)
SELECT company, count(*) AS rows, count(DISTINCT job_key) AS postings,
       coalesce(list_sort(list(DISTINCT platform) FILTER (WHERE platform <> 'unknown')), []) AS platforms
FROM j WHERE company IS NOT NULL GROUP BY company
"""
