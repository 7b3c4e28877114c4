"""Jobs on a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postings.operators import hits as H
from postings.operators import quality as Q
from postings.operators import reports as R
from postings.operators import search as SE
from postings.operators import store as ST
from postings.sources.tables import SCHEMAS, STORE_TABLES
from postings.sql.functions import register_functions

NOON = dt.datetime(2026, 3, 1, 12)


def table(spark, name, *rows):
    """Table ``name`` with the given rows; columns that a row leaves out are null."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    return spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in rows], empty.schema)


def answers(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def merged(spark):
    card = lambda seq, run, keyword, job=None, ext=None: {
        "seq": seq, "run_id": run, "keyword": keyword, "job_id": job, "external_id": ext, "href": f"/viewjob/{seq}"}
    return H.merge_keyword_hits(table(
        spark, "search_hits", card(9, 2, "java", "a"), card(4, 1, "sql", "a"), card(5, 1, "SQL", "a"), card(7, 2, "sql", "a"),
        card(7, 2, "sql", "a"), card(3, 1, "go", "", "b"), card(1, 1, "sql", "", None), card(6, 1, "java", "c")))


def test_merge_keyword_hits(merged):
    got = merged.select("job_key", "first_seq", "run_id", "href", "keywords", "hits", "runs")
    assert answers(got) == [("a", 4, 1, "/viewjob/4", ["sql", "SQL", "java"], 4, 2),
                            ("b", 3, 1, "/viewjob/3", ["go"], 1, 1), ("c", 6, 1, "/viewjob/6", ["java"], 1, 1)]


def test_order_per_keyword(spark, merged):
    config = table(spark, "search_config", {"config_id": 1, "search_keywords": ["java", "sql"]},
                   {"config_id": 2, "search_keywords": ["go"]})
    ordered = SE.order_per_keyword(merged, SE.search_requests(config))
    assert answers(ordered.select("order_pos", "job_key", "rank")) == [(1, "a", 1), (2, "c", 1), (3, "b", None)]


def test_cap_per_run(spark):
    sites = table(spark, "career_sites", {"id": 1, "max_applications_per_run": 1}, {"id": 2, "max_applications_per_run": 999999})
    sent = lambda i, site, hours: {"id": i, "job_site_id": site, "applied_at": NOON + dt.timedelta(hours=hours)}
    apps = [sent(1, 1, 1), sent(2, 1, 0), sent(3, 1, 12), sent(4, 2, 0), *[sent(i, 3, 0) for i in range(10, 21)]]
    got = {r.id: (r.rank, r.allowed, r.remaining) for r in ST.cap_per_run(table(spark, "application_log", *apps), sites).collect()}
    assert (got[2], got[1], got[3], got[4]) == ((1, True, 0), (2, False, 0), (1, True, 0), (1, True, None))
    assert (got[10], got[19], got[20]) == ((1, True, 9), (10, True, 0), (11, False, 0))  # unknown site: 10 a run


def test_apply_status_updates(spark):
    listing = lambda i, key, **more: {"id": i, "job_site_id": 1, "external_job_id": key, "status": "discovered",
                                      "last_error": "old", "updated_at": NOON, **more}
    update = lambda i, key, status, inc, hours, error=None: {
        "update_id": i, "job_site_id": 1, "external_job_id": key, "status": status, "attempts_increment": inc,
        "error": error, "updated_at": NOON + dt.timedelta(hours=hours)}
    listings = table(spark, "listing_queue", listing(1, "a", attempts=2), listing(2, " a "), listing(3, "b", attempts=5))
    updates = table(spark, "status_updates", update(1, "a ", "applied", "x", 2), update(2, "a", "failed", " 3 ", 1, "timeout"),
                    update(3, "a", "failed", "1.0", 1), update(4, "z", "failed", "1", 1))
    new, unmatched = ST.apply_status_updates(listings, updates)
    later = NOON + dt.timedelta(hours=2)
    assert answers(new.select("id", "status", "attempts", "last_error", "updated_at")) == [
        (1, "applied", 5, "timeout", later), (2, "applied", 3, "timeout", later), (3, "discovered", 5, "old", NOON)]
    assert [r.update_id for r in unmatched.collect()] == [4]


def test_site_funnel(spark):
    got = R.site_funnel(
        table(spark, "career_sites", {"id": 1}, {"id": 2}),
        table(spark, "listing_queue", *[{"id": i, "job_site_id": 1, "status": s} for i, s in enumerate(["applied", "failed", None, "discovered"])]),
        table(spark, "application_log", *[{"id": i, "job_site_id": s, "status": x} for i, (s, x) in enumerate(
            [(1, "success"), (1, "failed"), (1, "skipped"), (3, "skipped")])]))
    assert answers(got) == [(1, True, 4, 1, 3, 1, 0.5, 0.25), (2, True, 0, 0, 0, 0, None, None), (3, False, 0, 0, 1, 0, None, None)]


def test_store_checks(spark):
    whole = {"company_name": "c", "category": "Consulting firm", "search_url_template": "t"}
    rows = {
        "ats_platforms": [{"id": 1, "name": "p", "class_handler": ""}],
        "career_sites": [{"id": 1, "domain": "d", "ats_platform_id": 1, **whole},
                         {"id": 2, "domain": "d", "ats_platform_id": 9, **whole, "category": "consulting firm"}],
        "site_selectors": [{"id": 1, "type": "listing", "config_json": "{}"}],
        "listing_queue": [{"id": i, "job_site_id": 1, "external_job_id": key, "job_url": "u"} for i, key in [(1, "x"), (2, "x"), (3, "X")]],
        "application_log": [{"id": 5, "job_site_id": 1, "job_listing_id": 4, "status": "Success"}, {"id": 6, "job_site_id": 1}],
    }
    tables = {t: table(spark, t, *rows[t]) for t in STORE_TABLES}
    assert answers(Q.check_domains(tables)) == [("application_log", 5, "status", "Success"), ("career_sites", 2, "category", "consulting firm")]
    assert answers(Q.check_unique(tables)) == [("career_sites.domain", "d", 2), ("listing_queue.job_site_id+external_job_id", "1|x", 2)]
    assert answers(Q.check_foreign_keys(tables)) == [("application_log.job_listing_id", 5, 4), ("career_sites.ats_platform_id", 2, 9)]
    assert answers(Q.check_required(tables)) == [("application_log", 6, "status"), ("site_selectors", 1, "ats_platform_id|job_site_id")]


def test_parsers_called_from_sql(spark):
    register_functions(spark)
    text = "3d\n Data Engineer \r\n\nPune, India\nRemote\nContract\nAcme: builds kites\nNYSE: ACM\n: since 1990"
    df = spark.createDataFrame([(text, 'a "b\\é\U0001F600')], "t string, k string").select(
        F.expr("postings_parse_card(t)").alias("card"), F.expr("postings_parse_title(t)").alias("title"),
        F.expr("postings_search_url(k, 7)").alias("url"), F.expr("postings_parse_card(null).location").alias("none"))
    r = df.first()
    assert tuple(r.card) == ("Data Engineer", "Pune, India", "Pune", None, "India", "Remote", "Contract", "Acme: builds kites", "since 1990")
    assert tuple(r.title) == ("Data Engineer", "Pune, India", "remote", "contract", "Acme")
    assert r.url.endswith("%22searchQuery%22%3A%20%22a%2B%5C%22b%5C%5C%5Cu00e9%5Cud83d%5Cude00%22%2C%20%22dateFetchedPastNDays%22%3A%207%7D")
    assert r.none is None


def test_daily_site_metrics(spark):
    late = dt.datetime(2026, 3, 1, 23, 59, 59)
    listings = table(spark, "listing_queue", *[{"id": i, "job_site_id": site, "created_at": at} for i, site, at in [
        (1, 1, NOON), (2, 1, late), (3, 1, late + dt.timedelta(seconds=1)), (4, 2, NOON)]])
    apps = table(spark, "application_log", *[
        {"id": i, "job_site_id": site, "status": status, "duration_sec": seconds, "applied_at": late} for i, site, status, seconds in [
            (1, 1, "success", 10.0), (2, 1, "failed", 30.0), (3, 1, "failed", None), (4, 1, "skipped", 99.0), (5, 3, "Success", 5.0)]])
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert answers(R.daily_site_metrics(listings, apps)) == answers(spark.createDataFrame(
        [(first, 1, 2, 3, 1, 2, 20.0), (second, 1, 1, 0, 0, 0, None), (first, 2, 1, 0, 0, 0, None), (first, 3, 0, 0, 0, 0, None)],
        "d DATE, site INT, found LONG, attempted LONG, succeeded LONG, failed LONG, seconds DOUBLE"))


def test_engine_run_plan(spark):
    sites = table(spark, "career_sites", *[
        {"id": i, "is_active": active, "company_name": name, "ats_platform_id": platform, "max_applications_per_run": cap}
        for i, active, name, platform, cap in [(1, True, "Acme", 7, 2), (2, False, "Acme", 7, 2), (3, True, "Bolt", 8, 999999)]])
    platforms = table(spark, "ats_platforms", {"id": 7, "name": "lever"})
    selectors = table(spark, "site_selectors", *[{"id": i, "job_site_id": 1, "type": kind, "config_json": config} for i, kind, config in [
        (1, "listing", "old"), (5, "listing", "new"), (6, "application", "other")]])
    listings = table(spark, "listing_queue", *[
        {"id": i, "job_site_id": site, "status": status, "job_url": f"u{i}", "created_at": NOON - dt.timedelta(hours=age)}
        for i, site, status, age in [(1, 1, "discovered", 0), (2, 1, "ready_to_apply", 5), (3, 1, "discovered", 5), (4, 1, "discovered", 9),
                                     (5, 1, "failed", 9), (6, 2, "discovered", 0), (7, 3, "discovered", 0), (8, 3, "discovered", 0)]])
    apps = table(spark, "application_log", {"id": 1, "job_url": "u4", "status": "success"}, {"id": 2, "job_listing_id": 7, "status": "failed"})
    plan = [(1, 2, 1, "lever", "new"), (1, 3, 2, "lever", "new"), (3, 7, 1, None, None), (3, 8, 2, None, None)]
    assert answers(ST.engine_run_plan(sites, platforms, selectors, listings, apps)) == plan
    assert answers(ST.engine_run_plan(sites, platforms, selectors, listings, apps, name="CM")) == plan[:2]
