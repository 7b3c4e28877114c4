"""Row-set operators against plain Python versions, on the odd table set (repeated rows and keys)
and on hand-built rows."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from postings.operators import rows as RO
from postings.sources.tables import read_table


def _hits(root):
    return pq.read_table(f"{root}/search_hits.parquet", columns=["seq", "job_id", "keyword", "run_id"]).to_pylist()


def test_first_per_key_matches_python(spark, odd_dir):
    df = read_table(spark, odd_dir, "search_hits").select("seq", "job_id", "keyword", "run_id").dropDuplicates(["seq"])
    got = {r.job_id: (r.seq, r.keyword, r.run_id) for r in RO.first_per_key(df, ["job_id"]).collect()}
    want: dict = {}
    for h in sorted(_hits(odd_dir), key=lambda h: h["seq"]):
        want.setdefault(h["job_id"], (h["seq"], h["keyword"], h["run_id"]))
    assert got == want


def test_new_rows_and_insert_missing(spark):
    existing = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "a", "z"), (1, "", "empty")],
                                     "site int, ext string, v string")
    incoming = spark.createDataFrame(
        [(1, "a", "dup", 5), (1, "c", "new-late", 9), (1, "c", "new-early", 3), (1, None, "nokey", 1),
         (1, "", "emptykey", 2), (2, "b", "other-site", 4)], "site int, ext string, v string, seq bigint")
    new = RO.new_rows(incoming, existing, ["site", "ext"])
    assert sorted((r.site, r.ext, r.v) for r in new.collect()) == [(1, "c", "new-early"), (2, "b", "other-site")]
    merged = RO.insert_missing(existing, new.drop("seq"), ["site", "ext"])
    assert merged.count() == 6
    again = RO.insert_missing(merged, new.drop("seq"), ["site", "ext"])
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in merged.collect())


def test_concat_searches_keeps_duplicates(spark):
    a = spark.createDataFrame([("k1", "j1"), ("k1", "j2")], "keyword string, job_id string")
    b = spark.createDataFrame([("j1", "k2", 7)], "job_id string, keyword string, rank int")
    out = RO.concat_searches(a, b, a)
    assert out.count() == 5
    assert out.columns == ["keyword", "job_id", "rank"]
    assert out.where("rank = 7").count() == 1


def test_cross_site_duplicates_on_built_rows(spark):
    from postings.operators.store import cross_site_duplicates

    rows = [(1, 1, "https://a.example/j/1"), (2, 2, "https://a.example/j/1"), (3, 2, "https://a.example/j/1"),
            (4, 1, "https://a.example/j/2"), (5, 1, "https://a.example/j/2"), (6, 3, None), (7, 4, None),
            (8, 3, ""), (9, 5, "")]
    df = spark.createDataFrame(rows, "id bigint, job_site_id int, job_url string")
    got = [tuple(r) for r in cross_site_duplicates(df).collect()]
    assert got == [("https://a.example/j/1", 2, 3, [1, 2])]


def test_match_url_rules_lowest_priority_wins(spark):
    from postings.operators.pages import match_url_rules

    anchors = spark.createDataFrame(
        [(1, 1, "https://Jobs.Lever.co/acme/1"), (1, 2, "https://acme.example/careers/jobs/2"), (1, 3, None),
         (2, 1, "https://boards.greenhouse.io/acme/jobs/3"), (2, 2, "mailto:hr@acme.example")],
        "page_id bigint, position int, href string")
    # given out of order on purpose: priority, not list position, decides
    url_rules = [(30, "any_jobs", r"/jobs/"), (10, "lever", r"lever\.co"), (20, "greenhouse", r"greenhouse\.io")]
    got = {(r.page_id, r.position): r.label for r in match_url_rules(anchors, url_rules).collect()}
    assert got == {(1, 1): "lever", (1, 2): "any_jobs", (2, 1): "greenhouse", (2, 2): None}
    assert match_url_rules(anchors, []).where("label IS NOT NULL").count() == 0


def test_stale_listings_on_built_rows(spark):
    import datetime as dt

    from postings.operators.store import stale_listings

    t = dt.datetime(2026, 3, 1)
    rows = [(1, 1, "discovered", t - dt.timedelta(days=20)), (2, 1, "ready_to_apply", t - dt.timedelta(days=3)),
            (3, 1, "applied", t - dt.timedelta(days=90)), (4, 2, "discovered", t - dt.timedelta(days=15)),
            (5, 2, "discovered", t - dt.timedelta(days=14)), (6, 3, "failed", t), (7, 4, None, t)]
    df = spark.createDataFrame(rows, "id bigint, job_site_id int, status string, updated_at timestamp")
    got = {r.job_site_id: (r.open_listings, r.stale_listings, r.oldest_stale_update)
           for r in stale_listings(df, t, 14).collect()}
    assert got == {1: (2, 1, t - dt.timedelta(days=20)), 2: (2, 1, t - dt.timedelta(days=15))}
