"""Listings against the application history, and board postings handed to the application queue.

An application belongs to a listing by listing id or by an equal job URL. Both sides are aggregated per
id and per URL first and joined afterwards, so a URL that many listings and many applications share
never turns into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import urls as U
from ..functions.cards import clean_company
from ..functions.strings import nonempty, ustrip
from .jobs import flat_jobs, read_jobs
from .ordered import hour_bucket, number_within
from .store import listing_per_url, not_yet_applied, successful_applications

CLOSED_STATUSES = ["applied", "blacklisted"]


def _open(status: str = "status") -> Column:
    """Whether a listing can still be applied to; a missing status counts as open."""
    return F.coalesce(~F.col(status).isin(CLOSED_STATUSES), F.lit(True))


def application_retry_queue(listings: DataFrame, apps: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Open listings with failed applications, no success and attempts left, ranked per site so that the
    one whose last failure is oldest comes first."""
    failed = apps.where(F.col("status") == "failed").select(
        "job_listing_id", "job_url", F.struct("applied_at", "id", "error_message").alias("event"))
    summary = [F.count(F.lit(1)).alias("n"), F.max("event").alias("last")]
    by_id = failed.groupBy("job_listing_id").agg(*summary).select(
        F.col("job_listing_id").alias("id"), F.col("n").alias("_n_id"), F.col("last").alias("_last_id"))
    by_url = failed.groupBy("job_url").agg(*summary).select("job_url", F.col("n").alias("_n_url"), F.col("last").alias("_last_url"))
    # applications that belong to a listing both ways count once
    by_both = failed.groupBy(F.col("job_listing_id").alias("id"), "job_url").agg(F.count(F.lit(1)).alias("_n_both"))

    attempts = F.coalesce("attempts", F.lit(0))
    waiting = not_yet_applied(listings.where(_open() & (attempts < max_attempts)), apps).select(
        "id", "job_site_id", "job_url", attempts.alias("attempts"))
    j = waiting.join(by_id, "id", "left").join(by_url, "job_url", "left").join(by_both, ["id", "job_url"], "left")
    n = [F.coalesce(c, F.lit(0)) for c in ("_n_id", "_n_url", "_n_both")]
    j = j.select("id", "job_site_id", "attempts", (n[0] + n[1] - n[2]).alias("failures"),
                 F.greatest("_last_id", "_last_url").alias("last")).where("failures > 0")
    j = j.select("*", F.col("last.applied_at").alias("last_failed_at"))
    ranked = number_within(j, ["last_failed_at", "id"], group_cols=["job_site_id"], bucket=hour_bucket("last_failed_at"), name="rank")
    return ranked.select(F.col("id").alias("listing_id"), "job_site_id", F.col("rank").cast("int").alias("rank"), "attempts",
                         "failures", "last_failed_at", F.col("last.error_message").alias("last_error"))


def status_findings(listings: DataFrame, apps: DataFrame) -> DataFrame:
    """Every listing with ``finding``: 'missed_success' when it is open although an application succeeded,
    'no_success' when it is applied without one, null when status and history agree. ``first`` is the
    earliest successful application."""
    event = F.struct(F.col("applied_at").isNull().alias("undated"), "applied_at", "id")
    ok = successful_applications(apps).select("job_listing_id", "job_url", event.alias("event"))
    by_id = ok.groupBy(F.col("job_listing_id").alias("id")).agg(F.min("event").alias("_by_id"))
    by_url = ok.groupBy("job_url").agg(F.min("event").alias("_by_url"))
    j = listings.join(by_id, "id", "left").join(by_url, "job_url", "left").withColumn("first", F.least("_by_id", "_by_url"))
    finding = F.when(F.col("first").isNotNull() & _open(), F.lit("missed_success")).when(
        F.col("first").isNull() & (F.col("status") == "applied"), F.lit("no_success"))
    return j.select(*[F.col(c) for c in listings.columns], "first", finding.alias("finding"))


def parent_domains(hosts: DataFrame) -> DataFrame:
    """``host, domain``: each host with itself and every domain above it."""
    labels = F.split("host", r"\.")
    return hosts.select("host", F.explode(F.transform(labels, lambda _, i: F.array_join(
        F.slice(labels, i + 1, F.size(labels)), "."))).alias("domain"))


def host_of(link: Column) -> Column:
    return F.lower(F.regexp_extract(link, "://([^/?#:]*)", 1))


def site_of_host(hosts: DataFrame, sites: DataFrame) -> DataFrame:
    """``host, job_site_id``: the active site whose domain is the host or a parent domain of it. The longest
    domain wins, then the smallest site id. ``hosts`` holds distinct lower-case hosts."""
    domains = sites.where("is_active").select(F.lower(ustrip("domain")).alias("domain"), F.col("id").alias("job_site_id")).where("domain <> ''")
    best = F.struct((-F.length("domain")).alias("shortness"), "job_site_id")
    return parent_domains(hosts).join(domains, "domain").groupBy("host").agg(F.min(best).alias("best")).select("host", "best.job_site_id")


def board_listings(jobs: DataFrame, sites: DataFrame, listings: DataFrame) -> DataFrame:
    """Board postings whose apply link lies on an active career site and that its queue doesn't have yet:
    ``job_site_id, external_job_id, job_title, job_url, seq``."""
    link = ustrip("ats_url")
    posts = read_jobs(jobs).where(F.col("job_id").isNotNull() & U.is_job_url("ats_url")).select(
        "seq", "job_id", "title", link.alias("job_url"), host_of(link).alias("host"))
    on_site = posts.join(site_of_host(posts.select("host").distinct(), sites), "host")
    first = on_site.groupBy("job_id").agg(F.min(F.struct("seq", "job_site_id", "job_url", "title")).alias("p")).select("job_id", "p.*")
    first = first.groupBy("job_site_id", "job_url").agg(F.min(F.struct("seq", "job_id", "title")).alias("p")).select(
        "job_site_id", F.col("p.job_id").alias("external_job_id"), F.col("p.title").alias("job_title"), "job_url", "p.seq")
    queued = listings.select("job_site_id", ustrip("external_job_id").alias("external_job_id"), "job_url")
    return first.join(queued.select("job_site_id", "external_job_id"), ["job_site_id", "external_job_id"], "left_anti").join(
        queued.select("job_site_id", "job_url"), ["job_site_id", "job_url"], "left_anti")


def new_career_hosts(jobs: DataFrame, sites: DataFrame) -> DataFrame:
    """Employers' own hosts that apply links lead to and no career site covers, active or not: ``domain``,
    the company most of its postings name, and its numbers of distinct postings and links. Subdomains count
    for the shortest uncovered host above them."""
    link = ustrip("ats_url")
    found = flat_jobs(jobs).select("job_id", nonempty(clean_company("company")).alias("company"), link.alias("link")).where(
        U.is_job_url("link") & U.detect_platform("link").isNull()).withColumn("host", F.regexp_replace(host_of(F.col("link")), r"^www\.", ""))
    above = parent_domains(found.select("host").where("host <> ''").distinct())
    covered = sites.select(F.lower(ustrip("domain")).alias("domain")).where("domain <> ''").distinct()
    hosts = above.join(covered.withColumn("covers", F.lit(True)), "domain", "left").groupBy("host").agg(
        F.max("covers").alias("covered")).where("covered IS NULL").select("host")
    roots = above.join(hosts, "host").join(hosts.select(F.col("host").alias("domain")), "domain").groupBy("host").agg(
        F.min_by("domain", F.length("domain")).alias("domain"))
    rows = found.join(roots, "host").select("domain", "job_id", "company", "link").distinct()
    counts = rows.groupBy("domain").agg(F.count_distinct("job_id").alias("postings"), F.count_distinct("link").alias("links"))
    names = rows.where("company IS NOT NULL AND job_id IS NOT NULL").groupBy("domain", "company").agg(F.count_distinct("job_id").alias("n"))
    usual = names.groupBy("domain").agg(F.min_by("company", F.struct(-F.col("n"), "company")).alias("company_name"))
    return counts.join(usual, "domain", "left").select("domain", "company_name", "postings", "links")


RESULT_STATUS = {"success": "applied", "failed": "failed", "dry_run": "dry_run"}


def results_with_listing(apps: DataFrame, listings: DataFrame) -> DataFrame:
    """Finished applications with ``listing_id``: the listing they name, else the first one with their job URL,
    else null."""
    done = apps.where(F.col("status").isin(list(RESULT_STATUS)))
    named = listings.select(F.col("id").alias("_named")).distinct()
    by_url = listing_per_url(listings).select("job_url", F.col("listing_id").alias("_by_url"))
    j = done.join(named, F.col("job_listing_id") == F.col("_named"), "left").join(by_url, "job_url", "left")
    return j.select(*apps.columns, F.coalesce("_named", "_by_url").alias("listing_id"))


def folded_results(results: DataFrame) -> DataFrame:
    """Per listing: number and latest time of its results, whether one succeeded, and the last status and error
    text by (applied_at, id). A dry run clears the text; a failure without a message leaves it. All of it
    combines before the shuffle."""
    at = ["applied_at", "id"]
    text = F.when(F.col("status") == "dry_run", "").when(F.col("status") == "failed", F.col("error_message"))
    status = F.coalesce(*[F.when(F.col("status") == s, t) for s, t in RESULT_STATUS.items()])
    r = results.where("listing_id is not null").select("listing_id", "applied_at", F.struct(*at, status.alias("status")).alias("event"),
                                                       F.when(text.isNotNull(), F.struct(*at, text.alias("text"))).alias("note"))
    return r.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("applied_at").alias("_at"), F.max(F.col("event.status") == "applied").alias("_won"),
        F.max("event").alias("_event"), F.max("note").alias("_note"))


def settled_listings(queue: DataFrame, folded: DataFrame, run_id: int) -> DataFrame:
    """``queue`` (listings with ``results`` and ``settled_run``) after the results of one run. Every result counts
    as an attempt; a listing that is applied or blacklisted keeps its status and error text."""
    j = queue.join(folded.withColumnRenamed("listing_id", "id"), "id", "left")
    has, keep = F.col("_n").isNotNull(), F.col("_n").isNull() | ~_open()
    n = F.coalesce("_n", F.lit(0))
    new = {
        "status": F.when(keep, F.col("status")).when(F.col("_won"), "applied").otherwise(F.col("_event.status")),
        "last_error": F.when(keep, F.col("last_error")).when(F.col("_won"), "").otherwise(F.coalesce("_note.text", "last_error")),
        "attempts": F.when(has, (F.coalesce("attempts", F.lit(0)) + n).cast("int")).otherwise(F.col("attempts")),
        # a listing's first results replace the time of its last update, later ones only move it forward
        "updated_at": F.when(has & (F.col("results") > 0), F.greatest("updated_at", "_at")).otherwise(F.coalesce("_at", "updated_at")),
        "results": F.col("results") + n,
        "settled_run": F.when(has, F.lit(run_id)).otherwise(F.col("settled_run")),
    }
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in queue.columns])
