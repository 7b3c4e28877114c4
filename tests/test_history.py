"""Status periods, crawler blocks, reposts and figures per period on small made-up events."""

from __future__ import annotations

import datetime as dt

from postings.operators import periods as P
from postings.operators.reposts import chain_starts, previous_postings

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_status_periods_follow_update_time(spark):
    updates = [(1, 1, " a ", "new", hours(0)), (5, 1, "a", "failed", hours(9)), (2, 1, "a", "new", hours(2)), (3, 1, "a", "ready", hours(3)),
               (4, 1, "a", "failed", hours(3)), (6, 1, "a", "new", hours(50)), (7, 1, "  ", "new", hours(1)), (8, 2, "a", "new", hours(1))]
    got = P.listing_status_history(spark.createDataFrame(
        updates, "update_id long, job_site_id int, external_job_id string, status string, updated_at timestamp"))
    rows = got.selectExpr("job_site_id", "external_job_id", "status", f"timestampdiff(HOUR, timestamp'{START.isoformat()}', valid_from)",
                          f"timestampdiff(HOUR, timestamp'{START.isoformat()}', valid_to)", "updates").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "a", "failed", 3, 50, 2), (1, "a", "new", 0, 3, 2), (1, "a", "new", 50, None, 1), (2, "a", "new", 1, None, 1)]


def test_block_periods_join_neighbours_only(spark):
    blocked = {2, 3, 7, 9}
    pages = [(i, hours(i * 0.7), 403 if i == 3 else 429 if i in blocked else None if i == 5 else 200, "<div></div>" * 3) for i in range(10)]
    got = P.crawl_block_periods(spark.createDataFrame(pages, "page_id long, fetched_at timestamp, http_status int, html string"))
    rows = {r.first_page_id: r for r in got.collect()}
    assert {k: r.blocked_pages for k, r in rows.items()} == {2: 2, 7: 1, 9: 1}
    free = {k: r.free_again and r.free_again.timestamp() for k, r in rows.items()}
    assert free == {2: hours(4 * 0.7).timestamp(), 7: hours(8 * 0.7).timestamp(), 9: None}


def test_reposts_lead_back_to_the_first(spark):
    alike = ("t", "l", "c")
    posts = [("p1", 0, 1, *alike), ("p2", 2, 3, *alike), ("p2b", 2, 3, *alike), ("p3", 4, 9, *alike), ("p4", 9, 10, *alike),
             ("p5", 11, 12, *alike), ("q", 20, 21, "t", "l", None), ("r", 30, 31, "t", "l", "other")]
    table = spark.createDataFrame([(k, hours(a), hours(b), *x) for k, a, b, *x in posts],
                                  "job_key string, first_seen timestamp, last_seen timestamp, alike_title string, alike_location string, alike_company string")
    links = {r.job_key: r.previous_key for r in previous_postings(table).collect()}
    assert links == {"p2": "p1", "p2b": "p1", "p3": "p2", "p4": "p2", "p5": "p4"}
    chain = spark.createDataFrame([(f"{i:03}", f"{i - 1:03}") for i in range(1, 101)], "job_key string, previous_key string")
    assert {(r.original_key, r.reposts - int(r.job_key)) for r in chain_starts(chain).collect()} == {("000", 0)}


def test_periods_from_stored_days(spark, tmp_path):
    def cards(rows):
        return spark.createDataFrame([(seq, f"k{key}" if key is not None else None, hours(24 * day)) for seq, key, day in rows],
                                     "seq long, job_id string, scraped_at timestamp").selectExpr("*", "'' AS external_id")

    asked = spark.createDataFrame([(START.date() + dt.timedelta(a), START.date() + dt.timedelta(b)) for a, b in
                                   [(0, 0), (0, 1), (-5, 40), (1, 0), (3, 4)]], "first_day date, last_day date")
    table = P.summary_table(spark, str(tmp_path))

    def answers():
        return {((r.first_day - START.date()).days, (r.last_day - START.date()).days): (r.cards, r.postings_est)
                for r in P.postings_in_periods(asked, table.read()).collect()}

    first = [(i, i % 3000, 0) for i in range(6000)] + [(1, 1, 0), (9999, None, 0)]
    P.store_day_summaries(cards(first), str(tmp_path))
    P.store_day_summaries(cards([(10000 + i, 2000 + i, 1) for i in range(2000)]), str(tmp_path))
    got = answers()
    assert {k: v[0] for k, v in got.items()} == {(0, 0): 6000, (0, 1): 8000, (-5, 40): 8000, (1, 0): 0, (3, 4): 0}
    assert abs(got[0, 0][1] - 3000) < 150 and abs(got[0, 1][1] - 4000) < 200 and got[3, 4][1] == 0
    # a card that arrives late for the first day counts there, and the second day stays
    P.store_day_summaries(cards([*first, (20000, 1, 0)]), str(tmp_path))
    assert (answers()[0, 0][0], answers()[0, 1][0]) == (6001, 8001)
