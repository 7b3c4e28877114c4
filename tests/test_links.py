"""Clicked links, shared application forms, missing pages and the flat jobs file, on made-up rows."""

from __future__ import annotations

import datetime as dt

from postings.operators import links as L
from postings.sources import files
from postings.sources.tables import SCHEMAS

FORM = "https://jobs.lever.co/acme/"


def rows_of(spark, table, rows):
    """Rows given as dicts; missing columns are null."""
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def clicks_and_pages(spark):
    day = dt.datetime(2026, 1, 1)
    clicks = rows_of(spark, "apply_clicks", [
        {"click_id": 1, "page_id": 1, "clicked_at": day, "landed_url": "about:blank"},
        {"click_id": 3, "page_id": 1, "clicked_at": day, "landed_url": f" {FORM}3 "},
        {"click_id": 2, "page_id": 2, "clicked_at": day, "landed_url": f"{FORM}2"},
        {"click_id": 4, "page_id": 9, "clicked_at": day, "landed_url": f"{FORM}9"}])
    pages = rows_of(spark, "job_pages", [{"page_id": 1, "job_id": "a", "html": ""}, {"page_id": 2, "job_id": "a", "html": ""},
                                         {"page_id": 3, "job_id": "e", "html": '<a href="/viewjob/f">f</a>', "http_status": 429}])
    return clicks, pages


def test_fill_clicked_links(spark):
    clicks, pages = clicks_and_pages(spark)
    enriched = spark.createDataFrame([(1, "a", None, None, True), (2, "a", "u", "p", True), (3, "a", None, None, False), (4, None, None, None, True)],
                                     "seq bigint, job_key string, ats_url string, ats_platform string, ats_attempted boolean")
    got = {r.seq: (r.ats_url, r.click_id) for r in L.fill_clicked_links(enriched, clicks, pages).collect()}
    assert got == {1: (f"{FORM}2", 2), 2: ("u", None), 3: (None, None), 4: (None, None)}


def test_same_job_groups(spark):
    clicks, pages = clicks_and_pages(spark)
    jobs = rows_of(spark, "job_records", [{"seq": 1, "job_id": "b", "ats_url": f"{FORM}3"}, {"seq": 2, "job_id": "c", "ats_url": f"{FORM}7"},
                                          {"seq": 3, "job_id": "d", "ats_url": "about:blank"}])
    attempts = rows_of(spark, "enrich_attempts", [{"job_id": "b", "ats_url": f"{FORM}7"}, {"job_id": "d"}])
    got = {r.job_id: (r.group_id, r.group_size) for r in L.same_job_groups(jobs, attempts, clicks, pages).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_pages_to_fetch(spark):
    _, pages = clicks_and_pages(spark)
    card = {"seq": 1, "job_id": "g"}
    hits = rows_of(spark, "search_hits", [card, card, {"seq": 2, "external_id": "g"}, {"seq": 3, "job_id": "h"}, {"seq": 4}])
    jobs = rows_of(spark, "job_records", [{"seq": 1, "job_id": "h", "ats_attempted": True}, {"seq": 2, "job_id": "i", "ats_url": " "}])
    got = {r.job_key: (r.failed_pages, r.hits, r.linking_pages) for r in L.pages_to_fetch(hits, jobs, pages).collect()}
    assert got == {"e": (1, 0, 0), "f": (0, 0, 1), "g": (0, 2, 0), "i": (0, 0, 0)}


def test_jobs_file_is_replaced_whole(spark, tmp_path):
    from postings.operators.jobs import flat_jobs

    odd = {"seq": 1, "job_id": "a", "title": 'q"\r\n\t é', "company": "", "source_keywords": [], "scraped_at": "junk"}
    first = flat_jobs(rows_of(spark, "job_records", [odd, {"seq": 2, "source_keywords": ["x", None]}]))
    now = dt.datetime(2026, 1, 1, 2, 3, 4, 567891)
    files.replace_jobs_file(first, str(tmp_path), now)
    back = files.read_jobs_file(spark, str(tmp_path))
    assert sorted(map(tuple, back.drop("job_count", "updated_at").collect())) == sorted(map(tuple, first.collect()))
    assert {(r.job_count, r.updated_at) for r in back.collect()} == {(2, now)}
    files.replace_jobs_file(first.limit(0), str(tmp_path), now)
    assert files.read_jobs_file(spark, str(tmp_path)).count() == 2
    files.replace_jobs_file(first.where("seq = 2"), str(tmp_path), now)
    assert [r.seq for r in files.read_jobs_file(spark, str(tmp_path)).collect()] == [2]
