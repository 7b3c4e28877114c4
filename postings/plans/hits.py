"""Jobs over the search-hit history: merged postings, parsed job rows and hit reports.

Each function takes (spark, data_dir), reads the tables it needs from ``data_dir`` and returns the
result DataFrame; jobs that write (the jobs table, id files) write under the session's shared
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hits as H
from ..operators import jobs as J
from ..operators.ordered import number_within
from ..session import run_dir
from ..sources import files, versions
from ..sources.tables import read_table
from ..sql import reference as R


def _hits(spark, root):
    return read_table(spark, root, "search_hits")


def merge_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """One row per posting found by any keyword search: its first card, the distinct keywords in the
    order they first found it, and its card and run counts."""
    return H.merge_keyword_hits(_hits(spark, root)).select(
        "job_key", "first_seq", "run_id", "href", "keywords", "hits", "runs")


def ingest_search_hits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse and merge cards into the jobs table, written as a new committed version; keyless cards
    are counted as rejected (``rejected`` in the returned frame's metadata file)."""
    hits = _hits(spark, root)
    jobs = H.ingest_search_hits(hits)
    table_dir = out_dir or run_dir(spark, "ingest_search_hits")
    versions.write_version(jobs, f"{table_dir}/jobs")
    rejected = H.keyless_cards(hits).agg(F.count(F.lit(1)).alias("rejected_cards"))
    versions.write_version(rejected, f"{table_dir}/rejected", "json")
    out = versions.read_current(spark, f"{table_dir}/jobs")
    return out.select("job_key", "job_id", "external_id", "title", "title_parsed", "location", "city", "state",
                      "country", "work_type", "company", "description", "url", "keywords", "first_seq", "scraped_at")


def job_id_from_href(spark: SparkSession, root: str) -> DataFrame:
    """Posting id parsed from each card link, and whether it equals the card's job_id column."""
    return H.job_ids_from_hrefs(_hits(spark, root))


def absolute_links(spark: SparkSession, root: str) -> DataFrame:
    """Each card link made absolute against the board's address."""
    return H.absolute_links(_hits(spark, root))


def parse_titles_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Card text parsed by the older title parser (title, location-like line, remote flag, position
    type, company)."""
    return H.parse_titles_legacy(_hits(spark, root))


def normalize_job_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per card: cleaned company, employment mode, position type of the position line and of the
    whole text."""
    return H.normalize_job_fields(_hits(spark, root))


def posting_activity(spark: SparkSession, root: str) -> DataFrame:
    """How each posting shows up in search over time: first and last sighting, runs, cards, days and
    keywords."""
    return H.posting_activity(_hits(spark, root))


def search_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per search run: keywords searched, cards, keyed cards, unique postings and duplicates
    removed."""
    return H.search_summary(_hits(spark, root)).select(
        "run_id", "searches", "total_hits", "keyed_hits", "unique_postings", "duplicates_removed")


def hit_latency_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC ingest day: cards, cards that arrived more than a day late and the largest delay."""
    return H.hit_latency_by_day(_hits(spark, root))


def approx_postings_per_keyword_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct postings per keyword and UTC day (HyperLogLog), with exact card counts."""
    return H.approx_postings_per_keyword_day(_hits(spark, root))


def run_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each logged or hit-producing run with its logged total against the postings its cards hold."""
    return H.run_log_reconcile(read_table(spark, root, "run_log"), _hits(spark, root))


def keyword_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of keywords, postings found by both and by each alone."""
    return H.keyword_overlap(H.merge_keyword_hits(_hits(spark, root)))


def keyword_platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings per keyword and hiring platform, the platform taken from the jobs file."""
    merged = H.merge_keyword_hits(_hits(spark, root))
    return H.keyword_platform_mix(merged, J.first_platform_per_key(read_table(spark, root, "job_records")))


def unseen_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose board URL is not yet a tracked listing URL, the first card per URL."""
    return H.unseen_by_url(_hits(spark, root), read_table(spark, root, "listing_queue"))


def plateau_stop(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Per run, the minute step at which distinct postings stopped growing for three steps (capped
    at n)."""
    return H.plateau_stop(_hits(spark, root), n)


def keyword_yield_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword and UTC week, the postings that keyword found before any other."""
    return H.keyword_yield_by_week(_hits(spark, root))


def write_job_ids(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ids of the merged postings in first-seen order, written as a text file and read back."""
    merged = H.merge_keyword_hits(_hits(spark, root)).select("job_key", "first_seq")
    lines = number_within(merged, ["first_seq"], name="line").select("line", F.col("job_key").alias("id"))
    path = f"{out_dir or run_dir(spark, 'write_job_ids')}/job_ids"
    files.write_ids(lines, path)
    return files.read_ids(spark, path)


# ---- reference SQL (DuckDB) for the jobs above -------------------------------------------------

_C = R.DISTINCT_CARDS

MERGED_POSTINGS_SQL = f"""
WITH k AS (SELECT seq, run_id, href, keyword, {R.key()} AS job_key FROM {_C} c WHERE {R.key()} IS NOT NULL),
f AS (SELECT job_key, min(seq) AS first_seq, arg_min_null(run_id, seq) AS run_id, arg_min_null(href, seq) AS href,
             count(*) AS hits, count(DISTINCT run_id) AS runs FROM k GROUP BY job_key),
kw AS (SELECT job_key, keyword, min(seq) AS s FROM k GROUP BY job_key, keyword),
kws AS (SELECT job_key, list(keyword ORDER BY s) AS keywords FROM kw GROUP BY job_key)
SELECT f.job_key, first_seq, run_id, href, keywords, hits, runs FROM f JOIN kws USING (job_key)
"""

HREF_JOB_IDS_SQL = f"""
SELECT seq, href, nullif(regexp_extract(href, '/viewjob/([A-Za-z0-9_-]+)', 1), '') AS job_id,
       nullif(regexp_extract(href, '/viewjob/([A-Za-z0-9_-]+)', 1), '') IS NOT DISTINCT FROM job_id AS matches_column
FROM {_C} c
"""

ABSOLUTE_LINKS_SQL = f"SELECT seq, {R.absolute('href')} AS url FROM {_C} c WHERE href IS NOT NULL"

POSTING_ACTIVITY_SQL = f"""
SELECT {R.key()} AS job_key, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       count(DISTINCT run_id) AS runs, count(*) AS hits, count(DISTINCT {R.utc_date('scraped_at')}) AS days,
       count(DISTINCT keyword) AS keywords
FROM {_C} c WHERE {R.key()} IS NOT NULL GROUP BY 1
"""

RUN_SEARCH_SUMMARY_SQL = f"""
SELECT run_id, count(DISTINCT keyword) AS searches, count(*) AS total_hits, count({R.key()}) AS keyed_hits,
       count(DISTINCT {R.key()}) AS unique_postings, count({R.key()}) - count(DISTINCT {R.key()}) AS duplicates_removed
FROM {_C} c GROUP BY run_id
"""

HIT_LATENCY_SQL = f"""
WITH d AS (SELECT {R.utc_date('ingested_at')} AS day, scraped_at, ingested_at,
                  floor((epoch_us(ingested_at) - epoch_us(scraped_at)) / 1000000.0) AS delay FROM {_C} c)
SELECT day, count(*) AS cards, count(*) FILTER (WHERE delay > 86400) AS late_cards, CAST(max(delay) AS BIGINT) AS max_delay_sec,
       count(*) FILTER (WHERE scraped_at > ingested_at) AS negative_delay
FROM d GROUP BY day
"""

RUN_RECONCILE_SQL = f"""
WITH h AS (SELECT run_id, count(DISTINCT {R.key()}) AS hit_postings, count(*) AS hits FROM {_C} c GROUP BY run_id)
SELECT coalesce(l.run_id, h.run_id) AS run_id, l.run_id IS NOT NULL AS logged, l.jobs_total,
       coalesce(h.hit_postings, 0) AS hit_postings, coalesce(h.hits, 0) AS hits,
       coalesce(l.run_id IS NOT NULL AND l.jobs_total = coalesce(h.hit_postings, 0), false) AS matches
FROM run_log l FULL OUTER JOIN h ON l.run_id = h.run_id
"""

KEYWORD_OVERLAP_SQL = f"""
WITH m AS ({MERGED_POSTINGS_SQL}),
pk AS (SELECT DISTINCT job_key, unnest(keywords) AS k FROM m),
tot AS (SELECT k, count(*) AS n FROM pk GROUP BY k),
pairs AS (SELECT a.k AS keyword_a, b.k AS keyword_b, count(*) AS shared FROM pk a JOIN pk b
          ON a.job_key = b.job_key AND a.k < b.k GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared, ta.n - shared AS a_only, tb.n - shared AS b_only
FROM pairs JOIN tot ta ON ta.k = keyword_a JOIN tot tb ON tb.k = keyword_b
"""

KEYWORD_PLATFORM_MIX_SQL = f"""
WITH m AS ({MERGED_POSTINGS_SQL}),
jp AS (SELECT {R.key()} AS job_key, arg_min_null({R.bucket()}, seq) AS platform FROM job_records
       WHERE {R.key()} IS NOT NULL GROUP BY 1),
x AS (SELECT m.job_key, unnest(m.keywords) AS keyword, coalesce(jp.platform, 'missing') AS platform
      FROM m LEFT JOIN jp USING (job_key))
SELECT keyword, platform, count(DISTINCT job_key) AS postings FROM x GROUP BY 1, 2
"""

UNSEEN_BY_URL_SQL = f"""
WITH i AS (SELECT {R.absolute('href')} AS url, seq, job_id FROM search_hits WHERE href IS NOT NULL),
f AS (SELECT url, min(seq) AS seq, arg_min_null(job_id, seq) AS job_id FROM i GROUP BY url)
SELECT url, seq, job_id FROM f WHERE url NOT IN (SELECT job_url FROM listing_queue WHERE job_url IS NOT NULL)
"""

PLATEAU_STOP_SQL = f"""
WITH k AS (SELECT run_id, {R.key()} AS job_key, scraped_at FROM {_C} c WHERE {R.key()} IS NOT NULL),
t AS (SELECT run_id, min(epoch_us(scraped_at)) AS t0 FROM k GROUP BY run_id),
fs AS (SELECT k.run_id, job_key, min(CAST(floor((epoch_us(scraped_at) - t0) / 60000000.0) AS BIGINT) + 1) AS step,
              max(CAST(floor((epoch_us(scraped_at) - t0) / 60000000.0) AS BIGINT) + 1) AS latest
       FROM k JOIN t USING (run_id) GROUP BY 1, 2),
last AS (SELECT run_id, max(latest) AS last_step FROM fs GROUP BY run_id),
grid AS (SELECT run_id, last_step, unnest(range(1, least(50, last_step + 3) + 1)) AS s FROM last),
cnt AS (SELECT g.run_id, g.s, g.last_step, (SELECT count(*) FROM fs WHERE fs.run_id = g.run_id AND fs.step <= g.s) AS c
        FROM grid g),
hit AS (SELECT a.run_id, min(a.s) AS ps FROM cnt a JOIN cnt b ON a.run_id = b.run_id AND b.s = a.s - 3
        WHERE a.s >= 4 AND a.c = b.c GROUP BY a.run_id),
ch AS (SELECT l.run_id, CAST(coalesce(h.ps, least(50, l.last_step)) AS INT) AS stop_step, h.ps IS NOT NULL AS plateaued
       FROM last l LEFT JOIN hit h USING (run_id))
SELECT ch.run_id, ch.stop_step, CAST(coalesce(cnt.c, 0) AS BIGINT) AS stop_count, ch.plateaued
FROM ch LEFT JOIN cnt ON cnt.run_id = ch.run_id AND cnt.s = ch.stop_step
"""

JOB_ID_LINES_SQL = f"""
WITH m AS ({MERGED_POSTINGS_SQL})
SELECT row_number() OVER (ORDER BY first_seq) AS line, job_key AS id FROM m
"""

LEGACY_TITLES_SQL = f"""
WITH l AS (SELECT seq, {R.card_lines()} AS ls FROM {_C} c),
o AS (SELECT seq, ls, CASE WHEN regexp_full_match(coalesce(ls[1], ''), '[0-9]+[hd]') THEN 1 ELSE 0 END AS i FROM l),
r AS (SELECT seq, ls[i + 1] AS title, ls[i + 2:] AS rest FROM o)
SELECT seq, title, {R.legacy_location("rest")} AS location, {R.legacy_mode("rest")} AS mode,
       {R.legacy_position_type("rest")} AS position_type, {R.legacy_company("rest")} AS company
FROM r
"""

NORMALIZED_FIELDS_SQL = f"""
WITH l AS (SELECT seq, card_text, {R.card_lines()} AS ls FROM {_C} c),
o AS (SELECT seq, card_text, ls, CASE WHEN regexp_full_match(coalesce(ls[1], ''), '[0-9]+[hdmw]') THEN 1 ELSE 0 END AS i FROM l),
f AS (SELECT seq, lower(card_text) AS low, ls[i + 3] AS work_type, ls[i + 4] AS position_line, ls[i + 5] AS company FROM o)
SELECT seq, {R.clean_company("company")} AS company_clean, {R.employment_mode("work_type")} AS employment_mode,
       CASE WHEN contains(lower(position_line), 'contract') THEN 'contract' WHEN contains(lower(position_line), 'intern')
            THEN 'internship' WHEN contains(lower(position_line), 'part') THEN 'part_time' ELSE 'full_time' END AS position_type,
       CASE WHEN contains(low, 'full time') OR contains(low, 'full-time') THEN 'full_time' WHEN contains(low, 'contract')
            THEN 'contract' WHEN contains(low, 'intern') THEN 'internship' ELSE 'full_time' END AS detail_type
FROM f
"""

INGESTED_JOBS_SQL = f"""
WITH k AS (SELECT *, {R.key()} AS job_key FROM {_C} c WHERE {R.key()} IS NOT NULL),
f AS (SELECT job_key, arg_min(seq, seq) AS first_seq FROM k GROUP BY job_key),
kw AS (SELECT job_key, keyword, min(seq) AS s FROM k GROUP BY job_key, keyword),
kws AS (SELECT job_key, list(keyword ORDER BY s) AS keywords FROM kw GROUP BY job_key),
c AS (SELECT k.*, {R.card_lines()} AS ls FROM k JOIN f ON k.job_key = f.job_key AND k.seq = f.first_seq),
o AS (SELECT *, CASE WHEN regexp_full_match(coalesce(ls[1], ''), '[0-9]+[hdmw]') THEN 1 ELSE 0 END AS i FROM c),
p AS (SELECT *, ls[i + 1] AS title_parsed, ls[i + 2] AS location, ls[i + 3] AS work_type, ls[i + 5] AS company,
             list_transform(string_split(ls[i + 2], ','), lambda x: {R.strip('x')}) AS parts,
             list_filter(list_transform(ls[i + 6:], lambda x: CASE WHEN starts_with(x, ':')
                 THEN {R.strip("regexp_replace(x, '^:+', '')")}
                 WHEN contains(x, 'NYSE:') OR contains(x, 'NASDAQ:') OR contains(x, 'YOE') THEN NULL ELSE x END),
                 lambda x: x IS NOT NULL) AS tail FROM o)
SELECT p.job_key, job_id, external_id,
       coalesce(CASE WHEN contains(card_text, 'Job Posting')
                THEN nullif(left({R.strip(f"replace({R.strip('card_text')}, 'Job Posting', '')")}, 200), '') END,
                nullif(title_parsed, ''), 'Job ' || p.job_key) AS title,
       title_parsed, location,
       CASE WHEN len(parts) >= 1 THEN parts[1] END AS city,
       CASE WHEN len(parts) >= 3 THEN parts[2] END AS state,
       CASE WHEN len(parts) = 2 THEN parts[2] WHEN len(parts) >= 3 THEN parts[3] END AS country,
       work_type, company,
       CASE WHEN len(tail) > 0 THEN array_to_string(tail, ' ') END AS description,
       {R.absolute('href')} AS url, keywords, seq AS first_seq, scraped_at
FROM p JOIN kws ON kws.job_key = p.job_key
"""

KEYWORD_WEEKLY_YIELD_SQL = f"""
WITH k AS (SELECT seq, keyword, scraped_at, {R.key()} AS job_key FROM {_C} c WHERE {R.key()} IS NOT NULL),
f AS (SELECT job_key, arg_min(keyword, seq) AS keyword, arg_min(scraped_at, seq) AS scraped_at FROM k GROUP BY job_key)
SELECT keyword, CAST(date_trunc('week', {R.utc_date('scraped_at')}) AS DATE) AS week, count(*) AS new_postings
FROM f GROUP BY 1, 2
"""
