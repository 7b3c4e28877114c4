"""Results of application runs in the listing queue, and the chance of success learned from them, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from postings.operators import chances
from postings.plans.applications import rank_open_listings, settle_application_run
from postings.sources import runs, versions
from postings.sources.parts import PartedTable
from postings.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 1, 12)


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, columns, rows):
        empty = spark.createDataFrame([], SCHEMAS[name])
        schema = ", ".join(f"{c} {empty.schema[c].dataType.simpleString()}" for c in columns.split())
        empty.unionByName(spark.createDataFrame(rows, schema), allowMissingColumns=True).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")

    def apply(*rows):  # id, listing, url, status, message
        write("application_log", "id job_site_id job_listing_id job_url status error_message applied_at",
              [(i, 1, listing, url, status, message, DAY + dt.timedelta(days=i)) for i, listing, url, status, message in rows])

    write("listing_queue", "id job_site_id external_job_id job_url status attempts last_error", [
        (1, 1, "a", "u1", "discovered", None, "old"), (2, 1, "b", "u2", "blacklisted", 3, "old"),
        (3, 1, "c", "u3", None, 1, "old"), (4, 1, "d", "u3", "discovered", 0, None), (5, 1, "e", "u5", "discovered", 0, None)])
    apply((1, 1, None, "failed", "timeout"), (2, 1, None, "success", None), (3, 1, None, "failed", "late"),
          (4, 2, None, "success", None), (5, 99, "u3", "failed", None), (6, None, "nowhere", "success", None), (7, 5, None, "skipped", None))
    return apply, f"{tmp_path}/in", f"{tmp_path}/state"


def settled(df):
    return sorted((r.listing_id, r.status, r.attempts, r.last_error, (r.updated_at - DAY).days, r.results) for r in df.collect())


FIRST = [(1, "applied", 3, "", 3, 3), (2, "blacklisted", 4, "old", 4, 1), (3, "failed", 2, "old", 5, 1)]


def outputs(spark, state, name):
    paths = versions.current_paths(spark, f"{state}/{name}", "run")
    return [spark.read.schema("job_site_id INT").parquet(p).count() for _, p in sorted(paths.items())]


def test_each_result_counts_once(spark, tables):
    apply, root, state = tables
    for _ in range(2):
        assert settled(settle_application_run(spark, root, state)) == FIRST
    assert outputs(spark, state, "history") == [3, 0] and outputs(spark, state, "without_listing") == [1, 0]
    apply((8, 3, None, "dry_run", None), (9, 1, None, "failed", "again"))
    assert settled(settle_application_run(spark, root, state)) == [
        (1, "applied", 4, "", 9, 4), FIRST[1], (3, "dry_run", 3, "", 8, 2)]
    assert outputs(spark, state, "metrics")[2] == 2  # the two days of the new results


@pytest.mark.parametrize("output", ["results", "queue", "history", "metrics", "without_listing"])
def test_a_stopped_run_goes_on(spark, tables, monkeypatch, output):
    _, root, state = tables
    real_output, real_change = runs.Run.output, PartedTable.change

    def stop(*_):
        raise RuntimeError("stopped")

    if output == "queue":
        monkeypatch.setattr(PartedTable, "change", stop)
    monkeypatch.setattr(runs.Run, "output", lambda run, name, do: real_output(run, name, stop if name == output else do))
    with pytest.raises(RuntimeError, match="stopped"):
        settle_application_run(spark, root, state)
    monkeypatch.setattr(runs.Run, "output", real_output)
    monkeypatch.setattr(PartedTable, "change", real_change)
    assert settled(settle_application_run(spark, root, state)) == FIRST
    assert outputs(spark, state, "history") == [3]


def test_ranking(spark, tables):
    _, root, _ = tables
    rows = rank_open_listings(spark, root).orderBy("rank").collect()
    assert [(r.listing_id, r.rank) for r in rows] == [(4, 1), (5, 2)] and all(0 <= r.success_chance <= 1 for r in rows)
    assert all(r.model_error is None and r.base_error is None for r in rows)  # all applications are of the last 30 days


def test_chances_follow_sites_and_titles(spark):
    rows = [(site, title, DAY + dt.timedelta(days=i), float((i % 10) < (8 if site == 1 else 3) + (1 if "data" in title else -1)))
            for site in (1, 2) for title in ("data engineer", "web engineer") for i in range(100)]
    results = spark.createDataFrame(rows, "job_site_id INT, job_title STRING, applied_at TIMESTAMP, won DOUBLE")
    new = spark.createDataFrame([(1, "Data Engineer"), (1, "Web"), (2, "Data Engineer"), (2, "web engineer"), (3, None), (None, "")],
                                "job_site_id INT, job_title STRING")
    chance = {(r.job_site_id, r.job_title): r.success_chance for r in chances.with_chance(new, *chances.learn(results)).collect()}
    assert chance[1, "Data Engineer"] > chance[1, "Web"] > chance[2, "Data Engineer"] > chance[2, "web engineer"]
    assert chance[3, None] == chance[None, ""] == pytest.approx(0.55)
    model, base = chances.held_out_errors(results)
    assert model < 0.85 * base
    none = chances.with_chance(new, *chances.learn(results.limit(0))).collect()
    assert len(none) == 6 and all(r.success_chance == 0.5 for r in none)


def test_ranking_of_empty_tables(spark, empty_dir):
    assert rank_open_listings(spark, empty_dir).collect() == []
