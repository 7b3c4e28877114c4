"""Retries, status repair and queue hand-over on small made-up tables with answers written by hand."""

from __future__ import annotations

import datetime as dt

from postings.operators import applications as AP
from postings.operators import quality as Q
from postings.sources.tables import SCHEMAS


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def listings(spark, rows):
    return spark.createDataFrame([(i, site, ext, None, url, status, attempts, None, day(1), day(1)) for i, site, ext, url, status, attempts in rows],
                                 SCHEMAS["listing_queue"])


def applications(spark, rows):
    return spark.createDataFrame([(i, 1, listing, "t", url, status, error, day(d), None) for i, listing, url, status, error, d in rows],
                                 SCHEMAS["application_log"])


def test_retry_queue(spark):
    queue = listings(spark, [(1, 1, "a", "u1", "failed", 2), (2, 1, "b", "u2", None, None), (3, 1, "c", "u3", "failed", 3),
                             (4, 1, "d", "u4", "applied", 0), (5, 1, "e", "u5", "failed", 0), (6, 2, "f", "u1", "discovered", 1)])
    log = applications(spark, [(1, 1, "u1", "failed", "by both", 5), (2, None, "u1", "failed", "by url", 7), (3, 2, None, "failed", "old", 3),
                               (4, 2, "x", "failed", "tie", 3), (5, 3, None, "failed", "", 3), (6, 4, None, "failed", "", 3),
                               (7, 5, None, "failed", "", 3), (8, None, "u5", "success", None, 4)])
    got = AP.application_retry_queue(queue, log).orderBy("job_site_id", "rank").collect()
    assert [(r.listing_id, r.job_site_id, r["rank"], r.attempts, r.failures, r.last_failed_at, r.last_error) for r in got] == [
        (2, 1, 1, 0, 2, day(3), "tie"), (1, 1, 2, 2, 2, day(7), "by url"), (6, 2, 1, 1, 2, day(7), "by url")]


def test_status_findings(spark):
    queue = listings(spark, [(1, 1, "a", "u1", "failed", 2), (2, 1, "b", "u2", "applied", 1), (3, 1, "c", "u3", "applied", 1),
                             (4, 1, "d", "u4", "blacklisted", 1), (5, 1, "e", "u5", None, 1), (6, 1, "f", "u6", "failed", 1)])
    log = applications(spark, [(9, 1, "u1", "success", None, 5), (8, None, "u1", "success", None, 5), (7, 2, None, "success", None, 5),
                               (6, 4, None, "success", None, 5), (5, None, "u5", "success", None, 6), (4, 6, None, "failed", None, 5)])
    got = {r.id: (r.finding, r.first and r.first.id) for r in AP.status_findings(queue, log).where("finding is not null").collect()}
    assert got == {1: ("missed_success", 8), 3: ("no_success", None), 5: ("missed_success", 5)}


def test_site_of_host(spark):
    hosts = spark.createDataFrame([("jobs.acme.example",), ("acme.example",), ("notacme.example",), ("x.eu.acme.example",)], "host string")
    sites = spark.createDataFrame([(1, " Acme.example", True), (2, "eu.acme.example", True), (3, "acme.example", True), (4, "notacme.example", False)],
                                  "id int, domain string, is_active boolean")
    got = {r.host: r.job_site_id for r in AP.site_of_host(hosts, sites).collect()}
    assert got == {"jobs.acme.example": 1, "acme.example": 1, "x.eu.acme.example": 2}


def test_load_reasons(spark):
    queue = listings(spark, [(1, 1, "a", "u", "failed", 0), (2, 1, "a", "u", None, 0), (3, 9, "a", "u", None, 0), (4, 1, None, "u", "odd", 0),
                             (5, 1, "b", "u", "odd", 0), (6, 1, "b", "u", "applied", 0)])
    sites = spark.createDataFrame([(1,)], "id int")
    got = {r.id: r.reason for r in Q.load_reasons("listing_queue", queue, {"career_sites": sites}).collect()}
    assert got == {1: None, 2: "duplicate", 3: "reference", 4: "required", 5: "domain", 6: None}


def test_strict_json():
    assert all(Q._strict_json(t) for t in ['{"a": 1, "a": 2}', " [] ", '"x"', "1" * 5000])
    assert not any(Q._strict_json(t) for t in [None, "", "{'a': 1}", "NaN", "{} {}", "[1,]", "{broken"])


def test_second_runs_find_nothing_new(spark, small_dir, tmp_path):
    from postings.plans import applications as jobs

    first = jobs.repair_listing_status(spark, small_dir, table_dir=str(tmp_path / "repair")).collect()
    again = jobs.repair_listing_status(spark, small_dir, table_dir=str(tmp_path / "repair")).collect()
    assert sorted(r.listing_id for r in again) == sorted(r.listing_id for r in first if r.finding == "no_success")
    assert all(r.finding == "no_success" for r in again)
    jobs.queue_board_postings(spark, small_dir, table_dir=str(tmp_path / "queue"))
    assert jobs.queue_board_postings(spark, small_dir, table_dir=str(tmp_path / "queue")).count() == 0


def test_new_career_hosts_join_subdomains(spark):
    # made-up postings on made-up hosts
    from postings.operators.applications import new_career_hosts
    from postings.sources.tables import SCHEMAS

    links = [("1", "https://www.acme.example/jobs/1", "Acme"), ("2", "https://eu.acme.example/jobs/2", "Acme: tools"), ("2", "https://eu.acme.example/jobs/2", "Acme"),
             ("3", "https://a.eu.acme.example/jobs/3", "Zeta"), ("4", "https://notacme.example/jobs/4", None), ("5", "https://jobs.known.example/jobs/5", "K"),
             ("6", "https://jobs.lever.co/x/jobs/6", "L")]
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(links)], "seq long, job_id string, ats_url string, company string")
    jobs = spark.createDataFrame([], SCHEMAS["job_records"]).unionByName(rows, allowMissingColumns=True)
    sites = spark.createDataFrame([(" Known.example ",), ("",), (None,)], "domain string")
    assert sorted(map(tuple, new_career_hosts(jobs, sites).collect())) == [("acme.example", "Acme", 3, 3), ("notacme.example", None, 1, 1)]
