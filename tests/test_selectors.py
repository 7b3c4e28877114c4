"""Selector-driven record extraction on hand-built pages, and the SQL-callable functions agreeing
with their DataFrame forms on every row of the small table set."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from postings.operators import selectors as SEL
from postings.plans import sql as sql_plans

# a made-up listing page: three job cards, one without a requisition span, nested markup,
# an entity and a void element inside a card
PAGE = """
<html><body>
<div class="nav"><a href="/home">Home</a></div>
<a href="https://jobs.lever.co/acme/123" target="_blank">Apply now</a>
<div class="job-card"><a href="/jobs/1"> Data <b>Engineer</b> </a><span class="req-2">26-1001</span></div>
<div class="job-card featured"><a href="/jobs/2">ML &amp; AI Lead</a><br><span class="req-2">26-1002</span></div>
<div class="job-card"><a href="/jobs/3">Analyst</a></div>
<div class="other"><a href="/jobs/4">Not a card</a></div>
</body></html>
"""

CONFIG = {"container": "div.job-card", "fields": {
    "title": {"selector": "a", "attr": "text"},
    "url": {"selector": "a", "attr": "href"},
    "external_id": {"selector": "span.req-2", "attr": "text"},
}}


def test_extract_from_html():
    recs = SEL.extract_from_html(PAGE, CONFIG)
    assert recs == [
        {"title": "Data Engineer", "url": "/jobs/1", "external_id": "26-1001"},
        {"title": "ML & AI Lead", "url": "/jobs/2", "external_id": "26-1002"},
        {"title": "Analyst", "url": "/jobs/3", "external_id": None},
    ]


def test_selector_forms():
    html = '<ul id="l"><li data-k="a b"><p>x</p></li><li data-k="c"><div><p>y</p></div></li></ul>'
    cfg = {"container": "ul#l > li[data-k~=b]", "fields": {"p": "p"}}
    assert SEL.extract_from_html(html, cfg) == [{"p": "x"}]
    # child combinator: only the p directly under an li, the nested one is skipped
    cfg = {"container": "ul", "fields": {"direct": {"selector": "li > p", "attr": "text"}}}
    assert [r["direct"] for r in SEL.extract_from_html(html, cfg)] == ["x"]
    cfg = {"container": "li", "fields": {"any": "p"}}
    assert [r["any"] for r in SEL.extract_from_html(html, cfg)] == ["x", "y"]
    assert SEL.extract_from_html(html, {"container": "", "fields": {}}) == []
    assert SEL.extract_from_html(None, CONFIG) == []


def test_extract_records_job(spark):
    pages = spark.createDataFrame(
        [(1, "j1", "https://board.example/viewjob/j1", PAGE, 200, dt.datetime(2026, 1, 1)),
         (2, "j2", "https://board.example/viewjob/j2", "<html>no links</html>", 200, dt.datetime(2026, 1, 1))],
        "page_id bigint, job_id string, page_url string, html string, http_status int, fetched_at timestamp")
    selectors = spark.createDataFrame(
        [(1, 1, None, "listing", json.dumps({"container": "div.other", "fields": {"t": "a"}}), dt.datetime(2026, 1, 1)),
         (2, 1, None, "listing", json.dumps(CONFIG), dt.datetime(2026, 1, 2)),
         (3, 1, None, "application", "{broken", dt.datetime(2026, 1, 3))],
        "id int, ats_platform_id int, job_site_id int, type string, config_json string, updated_at timestamp")
    platforms = spark.createDataFrame([(1, "Lever ", "handlers.Lever", True, dt.datetime(2026, 1, 1))],
                                      "id int, name string, class_handler string, is_headless_required boolean, "
                                      "created_at timestamp")
    sites = spark.createDataFrame([(7, "Jobs.Lever.co ")], "id int, domain string")
    rows = SEL.extract_records(pages, selectors, platforms, sites).orderBy("record").collect()
    assert [(r.page_id, r.record, r.fields["title"], r.fields["external_id"]) for r in rows] == [
        (1, 1, "Data Engineer", "26-1001"), (1, 2, "ML & AI Lead", "26-1002"), (1, 3, "Analyst", None)]


    # the configuration of the site that the link lies on goes first
    own = spark.createDataFrame([(4, None, 7, "listing", json.dumps({"container": "div.other", "fields": {"t": "a"}}), None)], selectors.schema)
    rows = SEL.extract_records(pages, selectors.unionByName(own), platforms, sites).collect()
    assert [(r.page_id, r.fields) for r in rows] == [(1, {"t": "Not a card"})]


def test_more_selector_forms():
    html = '<div aria-label="Job card" jobId="7"><small>a</small><small>b</small><small>c</small></div><p class="x">d</p>'
    cfg = {"container": 'div[aria-label="Job card"], p.x', "fields": {
        "third": "small:nth-child(3)", "last": "small:last-child", "id": {"selector": "*", "attr": "text"}}}
    assert SEL.extract_from_html(html, cfg) == [{"third": "c", "last": "c", "id": "a"}, {"third": None, "last": None, "id": None}]
    cfg = {"container": "body", "fields": {"id": {"selector": "div[jobId]", "attr": "jobId"}}}
    assert SEL.extract_from_html(f"<body>{html}</body>", cfg) == [{"id": "7"}]
    assert SEL.extract_from_html(html, ["not", "an", "object"]) == []


def test_unclosed_tags_nest_deeply():
    assert len(SEL.extract_from_html("<li>x" * 3000, {"container": "li", "fields": {}})) == 3000
    assert SEL.extract_from_html("<ul>" + "<li>x" * 3000, {"container": "ul", "fields": {"t": "li"}}) == [{"t": "x" * 3000}]


def test_unreadable_selectors(spark):
    rows = [(1, "listing", json.dumps({"container": "div", "fields": {"a": "a:hover", "b": "b"}})), (2, "listing", "{broken"),
            (3, "listing", "[1]"), (4, "application", "{broken"), (5, "listing", json.dumps({"fields": {}}))]
    out = SEL.unreadable_selectors(spark.createDataFrame(rows, "id int, type string, config_json string"))
    assert {(r.selector_id, r.part) for r in out.collect()} == {(1, "fields.a"), (2, "config_json"), (3, "config_json"), (5, "container")}


def test_sql_functions_agree_with_frames(spark, small_dir):
    out = sql_plans.sql_functions(spark, small_dir)
    assert out.count() > 0
    assert out.where(~F.col("equal")).count() == 0
